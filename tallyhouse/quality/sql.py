"""DuckDB reference SQL for the quality queries. Tests compare each query's output with its reference result."""

from itertools import permutations

from tallyhouse.cleaning.sql import CUSTOMER_CTES, FEED_CTES, SALE_CTES
from tallyhouse.functions.sql import (
    date,
    exact_product,
    median,
    number,
    phone,
    present,
    trim_sql,
    value,
)
from tallyhouse.operators.constraints import Rule
from tallyhouse.quality.reconciliation import DECLARED_RULES
from tallyhouse.sources.tables import RAW_TABLES
from tallyhouse.warehouse.sql import STAR_SCHEMA_CTES

QUALITY_REPORT = f"""
WITH {FEED_CTES},
later_sales AS (
    FROM typed_sales WHERE transaction_id IS NOT NULL
    QUALIFY row_no > min(row_no) OVER (PARTITION BY transaction_id)),
dropped_sales AS (FROM sales_raw ANTI JOIN clean_sales USING (row_no)),
without_email AS (FROM distinct_customers WHERE coalesce({trim_sql("email")}, '') = ''),
counters(section, metric, value) AS (
    SELECT 'customers', 'customers_processed', count(*) FROM customers_raw UNION ALL
    SELECT 'customers', 'customers_exact_dupes_removed', count(*)
    FROM customers_raw ANTI JOIN distinct_customers USING (row_no) UNION ALL
    SELECT 'customers', 'customers_missing_emails_filled', 2 * count(*) - count(email) FROM without_email UNION ALL
    SELECT 'customers', 'customers_missing_emails_actual', count(*) FROM without_email UNION ALL
    SELECT 'customers', 'customers_loaded', count(*) FROM clean_customers UNION ALL
    SELECT 'products', 'products_processed', count(*) FROM products_raw UNION ALL
    SELECT 'products', 'products_missing_price_imputed', count(*) - count(price) FROM standard_products UNION ALL
    SELECT 'products', 'products_missing_stock_defaulted', count(*) - count(stock_quantity)
    FROM standard_products UNION ALL
    SELECT 'products', 'products_loaded', count(*) FROM clean_products UNION ALL
    SELECT 'sales', 'sales_processed', count(*) FROM sales_raw UNION ALL
    SELECT 'sales', 'sales_dupes_removed', count(*) FROM later_sales UNION ALL
    SELECT 'sales', 'sales_fk_missing_dropped', count(*) FROM dropped_sales UNION ALL
    SELECT 'sales', 'sales_invalid_dropped', count(*)
    FROM dropped_sales ANTI JOIN later_sales USING (row_no) UNION ALL
    SELECT 'sales', 'orders_to_load', count(*) FROM clean_sales UNION ALL
    SELECT 'sales', 'order_items_to_load', count(*) FROM clean_sales)
SELECT * FROM counters"""


def _rule_audit_sql(table: str, rule: Rule) -> str:
    columns = ",".join(rule.columns)
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in rule.columns)
    violations_sql = {
        "not_null": f"FROM {table} WHERE NOT ({all_not_null})",
        "unique": f"FROM {table} WHERE {all_not_null} QUALIFY row_number() OVER (PARTITION BY {columns}) > 1",
        "foreign_key": f"FROM {table} ANTI JOIN {rule.parent} USING ({columns}) WHERE {all_not_null}",
    }[rule.kind]
    return f"""
SELECT '{table}' AS table_name, '{columns}' AS column_name, '{rule.kind}' AS rule,
       (SELECT count(*) FROM {table}) AS checked_rows, (SELECT count(*) FROM ({violations_sql})) AS violations"""


CONSTRAINT_AUDIT = " UNION ALL ".join(
    _rule_audit_sql(table, rule)
    for table, rules in DECLARED_RULES.items()
    for rule in rules
)


def _field_profile_sql(feed: str, field: str) -> str:
    parsers = {"price": number, "quantity": number, "date": date, "phone": phone}
    parser = parsers.get(field.split("_")[-1], present)
    return f"""
SELECT '{feed}' AS feed, '{field}' AS column_name, count(*) AS total_rows,
       count(*) - count(text) AS missing_values, count(text) - count(content) AS blank_values,
       count(*) FILTER (text <> content) AS padded_values, count(DISTINCT content) AS distinct_values,
       (max(length(text)) FILTER (content IS NOT NULL))::INT AS max_length,
       count(content) FILTER (reading IS NULL) AS unreadable_values
FROM (SELECT {value(field)} AS text, {present(field)} AS content, {parser(field)} AS reading FROM {feed})"""


FEED_PROFILE = " UNION ALL ".join(
    _field_profile_sql(table.name, field)
    for table in RAW_TABLES
    for field in table.columns
    if field != "row_no"
)


def _code_rejection_cases_sql(entity: str) -> str:
    key = f"{entity}_id"
    return f"""
        WHEN s.{key} IS NULL THEN 'no_{entity}'
        WHEN NOT EXISTS (FROM {entity}s_raw m WHERE {value(f"m.{key}")} = s.{key}) THEN 'unknown_{entity}'
        WHEN NOT EXISTS (FROM clean_{entity}s m WHERE m.{key} = s.{key}) THEN 'deduplicated_{entity}'"""


REJECTED_SALES = f"""
WITH {FEED_CTES},
judged AS (
    SELECT row_no, transaction_id, CASE
        WHEN transaction_id IS NULL THEN 'no_transaction_id'
        WHEN row_no > min(row_no) OVER (PARTITION BY transaction_id) THEN 'duplicate'
        {_code_rejection_cases_sql("customer")} {_code_rejection_cases_sql("product")}
        WHEN transaction_date IS NULL THEN 'bad_date'
        WHEN quantity IS NULL THEN 'bad_quantity'
        WHEN unit_price IS NULL THEN 'bad_price' END AS reason
    FROM typed_sales s)
SELECT * FROM judged ANTI JOIN clean_sales USING (row_no)"""

DUPLICATE_CONFLICTS = f"""
WITH {SALE_CTES},
variants AS (
    SELECT * EXCLUDE row_no, count(*) AS copies, min(row_no) AS seen_at
    FROM typed_sales WHERE transaction_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, seen_at > min(seen_at) OVER (PARTITION BY transaction_id) AS discarded FROM variants)
SELECT transaction_id, sum(copies)::BIGINT AS feed_rows, count(*) AS versions,
       count(DISTINCT product_id) AS products, min(seen_at) AS first_row_no,
       coalesce(sum({exact_product("quantity", "unit_price")}) FILTER (discarded), 0)::DOUBLE AS discarded_value
FROM ranked
GROUP BY transaction_id
HAVING count(*) > 1"""

UNIT_PRICE_OUTLIERS = f"""
WITH {SALE_CTES},
medians AS (
    SELECT product_id, {median("unit_price")} AS middle, count(unit_price) AS priced_rows
    FROM typed_sales GROUP BY 1)
SELECT row_no, product_id, s.unit_price::DOUBLE AS unit_price, middle::DOUBLE AS median_price, priced_rows,
       CASE WHEN s.unit_price > middle THEN 'high' ELSE 'low' END AS direction
FROM typed_sales s JOIN medians USING (product_id)
WHERE priced_rows >= 5 AND middle > 0
  AND (s.unit_price > 3 * middle OR {exact_product("s.unit_price", "3")} < middle)"""

CUSTOMER_CHANGE_PREVIEW = f"""
WITH {CUSTOMER_CTES},
compared AS (
    SELECT email, s.customer_id,
           concat_ws(',', CASE WHEN s.phone IS DISTINCT FROM c.phone THEN 'phone' END,
                     CASE WHEN s.city IS DISTINCT FROM c.city THEN 'city' END,
                     CASE WHEN s.registration_date IS DISTINCT FROM c.registration_date
                          THEN 'registration_date' END) AS changed_columns,
           (s.phone IS NOT NULL AND c.phone IS NULL)::INT + (s.city IS NOT NULL AND c.city IS NULL)::INT
               + (s.registration_date IS NOT NULL AND c.registration_date IS NULL)::INT AS erased_values
    FROM shop_customers s JOIN clean_customers c USING (email))
SELECT email, customer_id, CASE WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END AS action,
       changed_columns, erased_values
FROM compared
UNION ALL SELECT email, NULL, 'insert', '', 0 FROM clean_customers ANTI JOIN shop_customers USING (email)
UNION ALL SELECT email, customer_id, 'untouched', '', 0 FROM shop_customers ANTI JOIN compared USING (email)"""

ORDER_TOTAL_RECONCILIATION = """
SELECT order_id,
       CASE WHEN count(subtotal) = 0 THEN 'no_lines' WHEN o.total_amount IS NULL THEN 'no_header'
            ELSE 'mismatch' END AS issue,
       o.total_amount::DOUBLE AS total_amount, sum(subtotal)::DOUBLE AS line_total, count(subtotal) AS line_count,
       (coalesce(o.total_amount, 0) - coalesce(sum(subtotal), 0))::DOUBLE AS difference
FROM shop_orders o FULL JOIN shop_order_items USING (order_id)
GROUP BY order_id, o.total_amount
HAVING o.total_amount IS DISTINCT FROM sum(subtotal)"""

REVENUE_RECONCILIATION = f"""
WITH {FEED_CTES}
SELECT date_trunc('month', transaction_date)::DATE AS month_start, count(*) AS sale_count,
       sum(subtotal)::DOUBLE AS warehouse_revenue,
       sum({exact_product("trunc(quantity)", "unit_price")})::DOUBLE AS store_revenue,
       count(*) FILTER (quantity <> trunc(quantity)) AS fractional_sales,
       sum({exact_product("quantity - trunc(quantity)", "unit_price")})::DOUBLE AS truncation_gap,
       sum(subtotal - {exact_product("quantity", "unit_price")})::DOUBLE AS rounding_gap
FROM clean_sales
GROUP BY 1"""

ORPHAN_FACTS = f"""
WITH {STAR_SCHEMA_CTES},
orphans(dimension, missing_id, date_id, amount) AS (
    SELECT 'customer', customer_id, date_id, amount FROM facts ANTI JOIN staged_customers USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, date_id, amount FROM facts ANTI JOIN staged_products USING (product_id))
SELECT dimension, missing_id, count(*) AS sale_count, sum(amount)::DOUBLE AS revenue,
       min(date_id) AS first_day, max(date_id) AS last_day
FROM orphans
GROUP BY ALL"""


def _functional_dependency_sql(feed: str, determinant: str, dependent: str) -> str:
    return f"""
SELECT '{feed}' AS feed, '{determinant}' AS determinant, '{dependent}' AS dependent,
       coalesce(sum(n), 0)::BIGINT AS checked_rows, count(*) AS determinant_values,
       count(*) FILTER (kinds > 1) AS conflicting_values, coalesce(sum(n - most), 0)::BIGINT AS violating_rows
FROM (SELECT sum(n) AS n, max(n) AS most, count(*) AS kinds
      FROM (SELECT {present(determinant)} AS a, {present(dependent)} AS b, count(*) AS n FROM {feed} GROUP BY ALL)
      WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a)"""


FEED_DEPENDENCIES = " UNION ALL ".join(
    _functional_dependency_sql(table.name, *pair)
    for table in RAW_TABLES
    for pair in permutations(list(table.columns)[1:], 2)
)
