"""DuckDB reference SQL for the shop queries. Tests compare each query's output against its SQL equivalent."""

from tallyhouse.cleaning.sql import FEED_CTES
from tallyhouse.functions.sql import exact_product
from tallyhouse.sources.tables import SHOP_TABLES

REVENUE = f"sum({exact_product('quantity', 'unit_price')})"


def load_steps(keep_stored: bool) -> str:
    """Build the four ``loaded_`` CTEs, merging feeds into the existing tables if ``keep_stored``, else empty ones."""
    return f"""{FEED_CTES},
old_customers AS (FROM shop_customers WHERE {keep_stored}),
old_products AS (FROM shop_products WHERE {keep_stored}),
old_orders AS (FROM shop_orders WHERE {keep_stored}),
old_items AS (FROM shop_order_items WHERE {keep_stored}),
loaded_customers AS (
    FROM old_customers ANTI JOIN clean_customers USING (email)
    UNION ALL
    SELECT s.customer_id, s.first_name, s.last_name, email, c.phone, c.city, c.registration_date
    FROM old_customers s JOIN clean_customers c USING (email)
    UNION ALL
    SELECT (SELECT coalesce(max(customer_id), 0) FROM old_customers) + row_number() OVER (ORDER BY row_no),
           coalesce(first_name, ''), coalesce(last_name, ''), email, phone, city, registration_date
    FROM clean_customers ANTI JOIN old_customers USING (email)),
loaded_products AS (
    FROM old_products ANTI JOIN clean_products USING (product_name, category)
    UNION ALL
    SELECT s.product_id, product_name, category, c.price, c.stock_quantity
    FROM old_products s JOIN clean_products c USING (product_name, category)
    UNION ALL
    SELECT (SELECT coalesce(max(product_id), 0) FROM old_products) + row_number() OVER (ORDER BY row_no),
           product_name, category, price, stock_quantity
    FROM clean_products ANTI JOIN old_products USING (product_name, category)),
customer_codes AS (
    SELECT c.customer_id AS code, arg_min(s.customer_id, row_no) AS id
    FROM clean_customers c JOIN loaded_customers s USING (email) GROUP BY 1),
product_codes AS (
    SELECT c.product_id AS code, arg_max(s.product_id, row_no) AS id
    FROM clean_products c JOIN loaded_products s USING (product_name, category) GROUP BY 1),
resolved_sales AS (
    SELECT s.* REPLACE (c.id AS customer_id, p.id AS product_id)
    FROM clean_sales s
    JOIN customer_codes c ON c.code = s.customer_id
    JOIN product_codes p ON p.code = s.product_id),
new_sales AS (
    SELECT *,
           (SELECT coalesce(max(order_id), 0) FROM old_orders)
               + row_number() OVER (ORDER BY transaction_id) AS order_id,
           (SELECT coalesce(max(order_item_id), 0) FROM old_items)
               + row_number() OVER (ORDER BY row_no) AS order_item_id
    FROM resolved_sales ANTI JOIN old_orders USING (transaction_id)),
loaded_orders AS (
    FROM old_orders
    UNION ALL
    SELECT order_id, customer_id, transaction_date, subtotal, coalesce(status, 'Pending'), transaction_id
    FROM new_sales),
loaded_items AS (
    FROM old_items
    UNION ALL
    SELECT order_item_id, order_id, product_id, trunc(quantity)::BIGINT, unit_price, subtotal FROM new_sales)"""


_MERGED = f"WITH {load_steps(keep_stored=True)}"

UPSERT_CUSTOMERS = f"{_MERGED} SELECT * FROM loaded_customers"

UPSERT_PRODUCTS = (
    f"{_MERGED} SELECT * REPLACE (price::DOUBLE AS price) FROM loaded_products"
)

APPEND_ORDERS = f"{_MERGED} SELECT * REPLACE (total_amount::DOUBLE AS total_amount) FROM loaded_orders"

APPEND_ORDER_ITEMS = f"""{_MERGED}
SELECT * REPLACE (unit_price::DOUBLE AS unit_price, subtotal::DOUBLE AS subtotal) FROM loaded_items"""

ASSIGN_KEYS = f"{_MERGED} SELECT transaction_id, order_id FROM new_sales"

RESOLVE_KEYS = (
    f"{_MERGED} SELECT transaction_id, customer_id, product_id FROM resolved_sales"
)

ENSURE_TABLES = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS total_rows FROM {table.name}"
    for table in SHOP_TABLES
)

CUSTOMER_PURCHASE_HISTORY = f"""
SELECT first_name || ' ' || last_name AS customer_name, email,
       count(DISTINCT order_id) AS total_orders, {REVENUE}::DOUBLE AS total_spent
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
GROUP BY customer_id, customer_name, email
HAVING total_orders >= 2 AND {REVENUE} > 5000
ORDER BY total_spent DESC, email"""

CATEGORY_SALES = f"""
SELECT category, count(DISTINCT product_id) AS num_products,
       sum(quantity)::BIGINT AS total_quantity_sold, {REVENUE}::DOUBLE AS total_revenue
FROM shop_order_items JOIN shop_products USING (product_id)
GROUP BY ALL
HAVING {REVENUE} > 10000
ORDER BY total_revenue DESC, category"""

MONTHLY_SALES_TREND = f"""
SELECT monthname(min(order_date)) AS month_name, count(DISTINCT order_id) AS total_orders,
       {REVENUE}::DOUBLE AS monthly_revenue,
       (sum({REVENUE}) OVER (ORDER BY month(order_date)))::DOUBLE AS cumulative_revenue
FROM shop_order_items JOIN shop_orders USING (order_id)
WHERE year(order_date) = 2024
GROUP BY month(order_date)
ORDER BY month(order_date)"""
