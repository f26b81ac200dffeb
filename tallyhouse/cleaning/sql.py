"""DuckDB reference SQL for the cleaning queries. Tests compare each query's output against its reference."""

from tallyhouse.functions.sql import (
    category,
    date,
    date_parse_exprs,
    exact_product,
    round_half_even,
    median,
    number,
    phone,
    present,
    trim_sql,
    value,
)
from tallyhouse.schemas import CUSTOMER_FIELDS, SALE_FIELDS

SUBTOTAL = round_half_even(exact_product("quantity", "unit_price"))

CUSTOMER_CTES = f"""
standard_customers AS (
    SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS place,
           {value("customer_id")} AS customer_id, {value("email")} AS email,
           {trim_sql(value("first_name"))} AS first_name, {trim_sql(value("last_name"))} AS last_name,
           {phone("phone")} AS phone, {trim_sql(value("city"))} AS city,
           {date("registration_date")} AS registration_date
    FROM customers_raw),
distinct_customers AS (
    FROM standard_customers
    QUALIFY row_no = min(row_no) OVER (PARTITION BY {", ".join(CUSTOMER_FIELDS)})),
addressed_customers AS (
    SELECT coalesce(
               nullif({trim_sql("email")}, ''),
               'unknown+' || coalesce(nullif({trim_sql("customer_id")}, ''), 'row' || place) || '@example.com'
           ) AS email,
           row_no, customer_id, first_name, last_name, phone, city, registration_date
    FROM distinct_customers),
clean_customers AS (FROM addressed_customers QUALIFY row_no = min(row_no) OVER (PARTITION BY email))"""

PRODUCT_CTES = f"""
standard_products AS (
    SELECT row_no, {value("product_id")} AS product_id,
           coalesce({trim_sql(value("product_name"))}, '') AS product_name, {category("category")} AS category,
           {number("price")} AS price, {number("stock_quantity")} AS stock_quantity
    FROM products_raw),
category_medians AS (SELECT category, round({median("price")}, 4) AS own FROM standard_products GROUP BY 1),
priced_products AS (
    SELECT *, (SELECT round({median("price")}, 4) FROM standard_products) AS overall
    FROM standard_products JOIN category_medians USING (category)),
clean_products AS (
    SELECT product_name, category, row_no, product_id, coalesce(price, own, overall) AS price,
           trunc(coalesce(stock_quantity, 0))::BIGINT AS stock_quantity
    FROM priced_products
    QUALIFY row_no = min(row_no) OVER (PARTITION BY product_name, category))"""

SALE_CTES = f"""
identified_sales AS (
    SELECT * REPLACE ({present("transaction_id")} AS transaction_id, {present("customer_id")} AS customer_id,
                      {present("product_id")} AS product_id)
    FROM sales_raw),
typed_sales AS (
    SELECT transaction_id, row_no, customer_id, product_id, {number("quantity")} AS quantity,
           {number("unit_price")} AS unit_price, {date("transaction_date")} AS transaction_date,
           {trim_sql(value("status"))} AS status
    FROM identified_sales),
readable_sales AS (
    SELECT *, {SUBTOTAL} AS subtotal FROM typed_sales WHERE COLUMNS(* EXCLUDE status) IS NOT NULL)"""

FEED_CTES = f"""{CUSTOMER_CTES}, {PRODUCT_CTES}, {SALE_CTES},
clean_sales AS (
    FROM readable_sales
    WHERE row_no IN (SELECT min(row_no) FROM typed_sales GROUP BY transaction_id)
      AND customer_id IN (SELECT customer_id FROM clean_customers)
      AND product_id IN (SELECT product_id FROM clean_products))"""

CLEAN_CUSTOMERS = f"WITH {CUSTOMER_CTES} SELECT * FROM clean_customers"

CLEAN_PRODUCTS = (
    f"WITH {PRODUCT_CTES} SELECT * REPLACE (price::DOUBLE AS price) FROM clean_products"
)

_MEASURES = "quantity::DOUBLE AS quantity, unit_price::DOUBLE AS unit_price, subtotal::DOUBLE AS subtotal"

CLEAN_SALES = f"WITH {FEED_CTES} SELECT * REPLACE ({_MEASURES}) FROM clean_sales"

DERIVE_ORDER_ITEMS = f"WITH {SALE_CTES} SELECT DISTINCT * EXCLUDE row_no REPLACE ({_MEASURES}) FROM readable_sales"

DERIVE_ORDERS = f"""
WITH {SALE_CTES}
SELECT transaction_id, customer_id, transaction_date, status,
       count(*) AS line_count, sum(subtotal)::DOUBLE AS total_amount
FROM (SELECT DISTINCT * EXCLUDE row_no FROM readable_sales)
GROUP BY ALL"""

STANDARDIZE_PHONES = f"""
SELECT row_no, c.phone AS raw_phone, {phone("c.phone")} AS phone,
       CASE WHEN {phone("c.phone")} IS NOT NULL THEN 'valid'
            WHEN {present("c.phone")} IS NULL THEN 'missing' ELSE 'invalid' END AS outcome
FROM customers_raw c"""

STANDARDIZE_DATES = f"""
WITH attempts AS (
    SELECT row_no, {date("transaction_date")} AS parsed_date,
           [{", ".join(date_parse_exprs("transaction_date"))}] AS dates
    FROM sales_raw)
SELECT row_no, parsed_date,
       CASE WHEN parsed_date IS NOT NULL THEN list_position(dates, parsed_date) END::INT AS shape_no,
       coalesce(dates[2] <> dates[3], dates[4] <> dates[5], false) AS ambiguous
FROM attempts"""

STANDARDIZE_CATEGORIES = f"""
SELECT raw_category, {category("raw_category")} AS category, feed_rows
FROM (SELECT category AS raw_category, count(*) AS feed_rows FROM products_raw GROUP BY 1)"""

IMPUTE_MEDIAN = f"""
WITH {PRODUCT_CTES}
SELECT row_no, category, coalesce(p.price, own, overall)::DOUBLE AS price,
       CASE WHEN p.price IS NOT NULL THEN 'feed' WHEN own IS NOT NULL THEN 'category'
            WHEN overall IS NOT NULL THEN 'global' ELSE 'none' END AS price_source
FROM priced_products p"""

TRIM_TEXT = f"""
SELECT row_no, {", ".join(f"{trim_sql(value(name))} AS {name}" for name in CUSTOMER_FIELDS)}
FROM customers_raw"""

COERCE_NUMBERS = f"""
SELECT row_no, {number("quantity")}::DOUBLE AS quantity, {number("unit_price")}::DOUBLE AS unit_price
FROM sales_raw"""

FILL_EMAILS = f"""
WITH {CUSTOMER_CTES}
SELECT row_no, customer_id,
       coalesce(nullif({trim_sql("email")}, ''),
                'unknown+' || coalesce(nullif({trim_sql("customer_id")}, ''), 'row' || place) || '@example.com') AS email
FROM standard_customers"""

DEDUPE_EXACT = f"""
SELECT min(row_no) AS row_no, {", ".join(f"{value(name)} AS {name}" for name in SALE_FIELDS)}
FROM sales_raw
GROUP BY ALL"""

DEDUPE_KEEP_FIRST = f"""
WITH {SALE_CTES}
SELECT * FROM identified_sales WHERE transaction_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY transaction_id)"""

FILTER_FOREIGN_KEYS = f"""
WITH {FEED_CTES}
SELECT * FROM identified_sales
WHERE customer_id IN (SELECT customer_id FROM clean_customers)
  AND product_id IN (SELECT product_id FROM clean_products)"""
