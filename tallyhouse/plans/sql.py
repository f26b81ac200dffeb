"""DuckDB reference SQL for the end-to-end queries. Tests compare each query's output with its reference result."""

from tallyhouse.catalog.sql import CATALOG_CTES
from tallyhouse.cleaning.sql import FEED_CTES, PRODUCT_CTES
from tallyhouse.functions.sql import FULL_NAME
from tallyhouse.shop.sql import REVENUE, load_steps
from tallyhouse.warehouse import sql as warehouse

REBUILD_WAREHOUSE = f"""
WITH {warehouse.STAR_SCHEMA_CTES}
SELECT sale_id, {warehouse.FACT_VALUE_COLUMNS},
       year(date_id)::INT AS year, quarter(date_id)::INT AS quarter, monthname(date_id) AS month_name,
       full_name, city, category, price::DOUBLE AS price, currency, active
FROM facts LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)"""

REBUILD_TABLES = f"""
WITH {warehouse.STAR_SCHEMA_CTES}
SELECT 'dim_customer' AS table_name, count(*) AS total_rows FROM customers
UNION ALL SELECT 'dim_product', count(*) FROM products
UNION ALL SELECT 'dim_date', count(DISTINCT date_id) FROM day_versions
UNION ALL SELECT 'fact_sales', count(*) FROM facts
UNION ALL SELECT 'quarantined_sales', count(sale_id) FROM staged_sales WHERE {warehouse.INCOMPLETE_SALE_PREDICATE}"""


def _load_log_sql(
    load_no: int, table: str, versions_cte: str, key: str, revenue_expr: str
) -> str:
    return f"""
SELECT {load_no} AS load_no, '{table}' AS table_name, count(*) FILTER (first_load = {load_no}) AS inserted,
       count(*) FILTER (first_load < {load_no} AND loaded_by = {load_no}) AS matched,
       count(*) AS total_rows, {revenue_expr}::DOUBLE AS revenue
FROM (SELECT *, {warehouse.LOAD_NO} AS loaded_by, min(loaded_by) OVER (PARTITION BY {key}) AS first_load
      FROM {versions_cte} WHERE loaded_by <= {load_no}
      QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY loaded_by DESC, load_seq DESC) = 1)"""


REFRESH_WAREHOUSE = f"WITH {warehouse.STAR_SCHEMA_CTES}" + " UNION ALL ".join(
    _load_log_sql(load_no, *table_spec)
    for load_no in (1, 2)
    for table_spec in (
        ("dim_customer", "customer_versions", "customer_id", "NULL"),
        ("dim_product", "product_versions", "product_id", "NULL"),
        ("dim_date", "day_versions", "date_id", "NULL"),
        ("fact_sales", "sale_versions", "sale_id", "coalesce(sum(amount), 0)"),
    )
)

FEEDS_TO_WAREHOUSE = f"""
WITH {FEED_CTES},
customers AS (FROM clean_customers QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)),
products AS (FROM clean_products QUALIFY row_no = max(row_no) OVER (PARTITION BY product_id))
SELECT transaction_id AS sale_id, customer_id, product_id, transaction_date AS date_id,
       round(quantity, 2)::DOUBLE AS quantity, subtotal::DOUBLE AS amount, {FULL_NAME} AS full_name, email,
       product_name AS name, category, round(price, 2)::DOUBLE AS price, 'INR' AS currency, true AS active
FROM clean_sales JOIN customers USING (customer_id) JOIN products USING (product_id)"""

FEEDS_TO_BUSINESS_REPORTS = f"""
WITH {load_steps(keep_stored=False)},
lines AS (FROM loaded_items JOIN loaded_orders USING (order_id))
SELECT 'customers' AS report, email AS label, count(*) AS item_count, {REVENUE}::DOUBLE AS revenue,
       NULL::DOUBLE AS cumulative_revenue
FROM lines JOIN loaded_customers USING (customer_id)
GROUP BY email HAVING count(*) >= 2 AND {REVENUE} > 5000
UNION ALL
SELECT 'categories', category, count(DISTINCT product_id), {REVENUE}::DOUBLE, NULL
FROM lines JOIN loaded_products USING (product_id)
GROUP BY category HAVING {REVENUE} > 10000
UNION ALL
SELECT 'months', monthname(min(order_date)), count(*), {REVENUE}::DOUBLE,
       (sum({REVENUE}) OVER (ORDER BY month(order_date)))::DOUBLE
FROM lines WHERE year(order_date) = 2024
GROUP BY month(order_date)"""

STAGING_TO_WAREHOUSE_REPORTS = f"""
SELECT 'sales_kpis' AS report, 'all' AS label, total_orders AS item_count, total_revenue AS revenue
FROM ({warehouse.SALES_KPIS})
UNION ALL SELECT 'top_customers', customer_id, NULL, total_spent FROM ({warehouse.TOP_CUSTOMERS})
UNION ALL SELECT 'category_revenue', category, num_products, total_revenue FROM ({warehouse.CATEGORY_REVENUE})
UNION ALL SELECT 'price_band_revenue', price_band, num_products, revenue FROM ({warehouse.PRICE_BAND_REVENUE})
UNION ALL SELECT 'year_to_date_revenue', year || ' ' || month_name, NULL, cumulative_revenue
FROM ({warehouse.YEAR_TO_DATE_REVENUE})"""

FEEDS_TO_CATALOG = f"""
WITH {PRODUCT_CTES}, {CATALOG_CTES},
feed AS (FROM clean_products WHERE product_id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY product_id)),
updates AS (
    SELECT doc_no, feed.price AS new_price, stock_quantity, true AS changed
    FROM feed JOIN first_documents old USING (product_id)
    WHERE feed.price IS DISTINCT FROM old.price OR stock_quantity IS DISTINCT FROM stock)
SELECT doc_no, product_id, name, category, if(changed, new_price, price)::DOUBLE AS price,
       if(changed, stock_quantity, stock) AS stock, cardinality(specs)::BIGINT AS spec_count,
       len(reviews) AS review_count, if(changed, 'updated', 'unchanged') AS action
FROM product_catalog LEFT JOIN updates USING (doc_no)
UNION ALL
SELECT (SELECT coalesce(max(doc_no), 0) FROM product_catalog) + row_number() OVER (ORDER BY row_no),
       product_id, product_name, category, price::DOUBLE, stock_quantity, NULL, NULL, 'inserted'
FROM feed ANTI JOIN first_documents USING (product_id)"""
