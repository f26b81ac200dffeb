"""DuckDB reference SQL for the warehouse queries. Tests compare each query's result against its reference."""

from tallyhouse.cleaning.sql import FEED_CTES
from tallyhouse.functions.sql import FULL_NAME

INCOMPLETE_SALE_PREDICATE = (
    "(customer_id IS NULL OR product_id IS NULL OR sale_ts IS NULL)"
)
LOAD_NO = "(CASE WHEN batch_date < DATE '2024-10-01' THEN 1 ELSE 2 END)"
_PRODUCT_DEFAULTS = "coalesce(price, 0) AS price, coalesce(currency, 'INR') AS currency, coalesce(active, true) AS active"

STAR_SCHEMA_CTES = f"""
sale_versions AS (
    SELECT * REPLACE (coalesce(quantity, 1) AS quantity, coalesce(amount, 0) AS amount), sale_ts::DATE AS date_id
    FROM staged_sales WHERE sale_id IS NOT NULL AND NOT {INCOMPLETE_SALE_PREDICATE}),
customer_versions AS (SELECT *, {FULL_NAME} AS full_name FROM staged_customers WHERE customer_id IS NOT NULL),
product_versions AS (SELECT * REPLACE ({_PRODUCT_DEFAULTS}) FROM staged_products WHERE product_id IS NOT NULL),
day_versions AS (
    SELECT load_seq, batch_date, sale_ts::DATE AS date_id FROM staged_sales WHERE sale_ts IS NOT NULL),
facts AS (FROM sale_versions QUALIFY load_seq = max(load_seq) OVER (PARTITION BY sale_id)),
customers AS (FROM customer_versions QUALIFY load_seq = max(load_seq) OVER (PARTITION BY customer_id)),
products AS (FROM product_versions QUALIFY load_seq = max(load_seq) OVER (PARTITION BY product_id)),
categorized AS (SELECT facts.*, category FROM facts LEFT JOIN products USING (product_id))"""


def _build_incremental_load_sql(
    versions_cte: str, key: str, surrogate_key: str, order_by: str, columns: str
) -> str:
    return f"""
WITH {STAR_SCHEMA_CTES},
winners AS (
    SELECT *, {LOAD_NO} AS load_no FROM {versions_cte}
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY {key}, load_no)),
numbered AS (
    SELECT {key}, row_number() OVER (ORDER BY load_no, {order_by}) AS {surrogate_key}
    FROM (FROM winners QUALIFY load_no = min(load_no) OVER (PARTITION BY {key})))
SELECT {surrogate_key}, {key}, {columns}
FROM winners JOIN numbered USING ({key})
QUALIFY load_no = max(load_no) OVER (PARTITION BY {key})"""


LOAD_DIM_CUSTOMER = _build_incremental_load_sql(
    "customer_versions",
    "customer_id",
    "customer_sk",
    "customer_id",
    "full_name, email, phone, city",
)

LOAD_DIM_PRODUCT = _build_incremental_load_sql(
    "product_versions",
    "product_id",
    "product_sk",
    "product_id",
    "name, category, price::DOUBLE AS price, currency, active",
)

LOAD_DIM_DATE = _build_incremental_load_sql(
    "day_versions",
    "date_id",
    "date_sk",
    "date_id",
    """day(date_id)::INT AS day, month(date_id)::INT AS month, year(date_id)::INT AS year,
       quarter(date_id)::INT AS quarter, monthname(date_id) AS month_name""",
)

FACT_VALUE_COLUMNS = "customer_id, product_id, date_id, quantity::DOUBLE AS quantity, amount::DOUBLE AS amount"

LOAD_FACT_SALES = _build_incremental_load_sql(
    "sale_versions", "sale_id", "sales_sk", "date_id, sale_id", FACT_VALUE_COLUMNS
)

SALES_KPIS = f"""
WITH {STAR_SCHEMA_CTES}
SELECT sum(amount)::DOUBLE AS total_revenue, count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products
FROM facts"""

TOP_CUSTOMERS = f"""
WITH {STAR_SCHEMA_CTES}
SELECT customer_id, full_name, sum(amount)::DOUBLE AS total_spent
FROM facts LEFT JOIN customers USING (customer_id)
GROUP BY ALL
ORDER BY total_spent DESC, customer_id
LIMIT 10"""

CATEGORY_REVENUE = f"""
WITH {STAR_SCHEMA_CTES}
SELECT category,
       count(DISTINCT product_id) FILTER (product_id IN (SELECT product_id FROM products)) AS num_products,
       sum(quantity)::DOUBLE AS total_qty, sum(amount)::DOUBLE AS total_revenue
FROM categorized
GROUP BY category
ORDER BY total_revenue DESC, category NULLS FIRST"""

YEAR_TO_DATE_REVENUE = f"""
WITH {STAR_SCHEMA_CTES},
months AS (SELECT date_trunc('month', date_id) AS first_day, sum(amount) AS revenue FROM facts GROUP BY 1)
SELECT year(first_day)::INT AS year, monthname(first_day) AS month_name, revenue::DOUBLE AS monthly_revenue,
       (sum(revenue) OVER (PARTITION BY year(first_day) ORDER BY first_day))::DOUBLE AS cumulative_revenue
FROM months
ORDER BY first_day"""

PRICE_BAND_REVENUE = f"""
WITH {STAR_SCHEMA_CTES},
bands(price_band, low, high) AS (
    VALUES ('< 1k', NULL, 1000), ('1k–5k', 1000, 5000), ('5k–10k', 5000, 10000), ('>= 10k', 10000, NULL))
SELECT price_band, count(DISTINCT product_id) AS num_products, sum(amount)::DOUBLE AS revenue
FROM facts JOIN products USING (product_id)
JOIN bands ON coalesce(price >= low, true) AND coalesce(price < high, true)
GROUP BY ALL
ORDER BY revenue DESC, price_band"""

WAREHOUSE_LOAD_GATE = f"""
WITH checked(table_name, batch_date, own_key, is_incomplete, is_too_long) AS (
    SELECT 'staged_customers', batch_date, customer_id, false,
           length(customer_id) > 50 OR length(phone) > 50 OR length({FULL_NAME}) > 200
           OR length(email) > 200 OR length(city) > 100
    FROM staged_customers
    UNION ALL
    SELECT 'staged_products', batch_date, product_id, false,
           length(product_id) > 50 OR length(name) > 200 OR length(category) > 100 OR length(currency) > 10
    FROM staged_products
    UNION ALL
    SELECT 'staged_sales', batch_date, sale_id, {INCOMPLETE_SALE_PREDICATE},
           length(sale_id) > 50 OR length(customer_id) > 50 OR length(product_id) > 50
    FROM staged_sales)
SELECT table_name, batch_date, count(*) AS staged, count(*) - count(own_key) AS skipped,
       count(own_key) FILTER (is_incomplete) AS incomplete, count(own_key) FILTER (is_too_long) AS too_long,
       incomplete = 0 AND too_long = 0 AS accepted
FROM checked
GROUP BY table_name, batch_date"""

STAGE_WAREHOUSE = f"""
WITH {FEED_CTES}
SELECT row_no AS load_seq, transaction_id AS sale_id, customer_id, product_id,
       transaction_date::TIMESTAMP AS sale_ts, round(quantity, 2)::DOUBLE AS quantity, subtotal::DOUBLE AS amount
FROM clean_sales"""

REQUIRE_VALUES = f"""
SELECT * REPLACE (quantity::DOUBLE AS quantity, amount::DOUBLE AS amount)
FROM staged_sales WHERE sale_id IS NOT NULL AND NOT {INCOMPLETE_SALE_PREDICATE}"""

FILL_DEFAULTS = f"""
SELECT * REPLACE (price::DOUBLE AS price) FROM (SELECT * REPLACE ({_PRODUCT_DEFAULTS}) FROM staged_products)"""
