"""What the exact analyses return, in DuckDB's SQL. The tests compare each query with its statement."""

from tallyhouse.functions.sql import exact_product, trim_sql
from tallyhouse.shop.sql import REVENUE
from tallyhouse.warehouse.sql import STAR_SCHEMA_CTES


def _quintile_score_sql(worst_first: str) -> str:
    return (
        f"(1 + 5 * (rank() OVER (ORDER BY {worst_first}) - 1) // count(*) OVER ())::INT"
    )


CUSTOMER_RFM_SEGMENTS = f"""
WITH {STAR_SCHEMA_CTES},
activity AS (
    SELECT customer_id, ((SELECT max(date_id) FROM facts) - max(date_id))::INT AS recency_days,
           count(*) AS frequency, sum(amount) AS spent
    FROM facts GROUP BY 1)
SELECT customer_id, recency_days, frequency, spent::DOUBLE AS monetary, {_quintile_score_sql("recency_days DESC")} AS r_score,
       {_quintile_score_sql("frequency")} AS f_score, {_quintile_score_sql("spent")} AS m_score
FROM activity"""

COHORT_RETENTION = """
WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM shop_orders),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_offset,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, sum(total_amount)::DOUBLE AS revenue
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size"""

ORDER_STATUS_BREAKDOWN = f"""
WITH placed AS (
    SELECT *, lower(coalesce({trim_sql("status")}, 'pending')) AS state
    FROM shop_orders LEFT JOIN shop_customers USING (customer_id))
SELECT date_trunc('month', order_date)::DATE AS month_start, city, count(*) AS order_count,
       count(*) FILTER (state = 'cancelled') AS cancelled_orders,
       cancelled_orders / order_count AS cancellation_rate,
       sum(if(state = 'completed', total_amount, 0))::DOUBLE AS completed_amount,
       sum(if(state = 'pending', total_amount, 0))::DOUBLE AS pending_amount,
       sum(if(state = 'cancelled', total_amount, 0))::DOUBLE AS cancelled_amount,
       sum(if(state IN ('completed', 'pending', 'cancelled'), 0, total_amount))::DOUBLE AS other_amount
FROM placed
GROUP BY 1, 2"""

REVENUE_ROLLUP = f"""
WITH {STAR_SCHEMA_CTES},
dated AS (
    SELECT *, year(date_id)::INT AS year, quarter(date_id)::INT AS quarter, month(date_id)::INT AS month
    FROM categorized)
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
            ELSE 'all' END AS period_level,
       year, quarter, month, grouping(category) = 1 AS all_categories, category,
       count(*) AS sale_count, count(DISTINCT customer_id) AS customers, sum(amount)::DOUBLE AS revenue
FROM dated
GROUP BY ROLLUP (year, quarter, month), ROLLUP (category)
HAVING count(*) > 0"""

DAILY_REVENUE_TREND = f"""
WITH {STAR_SCHEMA_CTES},
entries(category, date_id, amount) AS (
    SELECT category, date_id, amount FROM categorized
    UNION ALL
    SELECT category, unnest((SELECT generate_series(min(date_id), max(date_id), INTERVAL 1 DAY) FROM facts)), 0
    FROM (SELECT DISTINCT category FROM categorized)),
days AS (SELECT category, date_id::DATE AS date_id, sum(amount) AS taken FROM entries GROUP BY 1, 2)
SELECT category, date_id, taken::DOUBLE AS revenue,
       (avg(taken) OVER (by_day ROWS 6 PRECEDING))::DOUBLE AS average_7_days,
       (lag(taken, 364) OVER by_day)::DOUBLE AS revenue_year_before
FROM days
WINDOW by_day AS (PARTITION BY category ORDER BY date_id)"""

MONTHLY_RESTATEMENT = f"""
WITH {STAR_SCHEMA_CTES},
months AS (SELECT DISTINCT date_trunc('month', date_id)::DATE AS month_start FROM sale_versions),
at_closing AS (
    SELECT month_start, date_id, amount
    FROM months JOIN sale_versions ON batch_date <= month_start + INTERVAL 1 MONTH
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY month_start, sale_id)),
entries(month_start, closed, latest) AS (
    SELECT month_start, amount, NULL FROM at_closing WHERE date_trunc('month', date_id) = month_start
    UNION ALL
    SELECT date_trunc('month', date_id)::DATE, NULL, amount FROM facts)
SELECT month_start, count(closed) AS closed_sales, coalesce(sum(closed), 0)::DOUBLE AS closed_revenue,
       count(latest) AS final_sales, coalesce(sum(latest), 0)::DOUBLE AS final_revenue,
       (coalesce(sum(latest), 0) - coalesce(sum(closed), 0))::DOUBLE AS restatement
FROM months LEFT JOIN entries USING (month_start)
GROUP BY month_start"""

PRODUCT_HISTORY = f"""
WITH {STAR_SCHEMA_CTES},
changes AS (
    FROM (SELECT *, struct_pack(name, category, price, currency, active) AS state FROM product_versions)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY load_seq))
SELECT product_id, (row_number() OVER in_order)::INT AS version_no, name, category, price::DOUBLE AS price,
       currency, active, batch_date AS valid_from, lead(batch_date) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY product_id ORDER BY load_seq)"""

SALES_AT_LIST_PRICE = f"""
WITH {STAR_SCHEMA_CTES},
prices AS (
    SELECT product_id, batch_date AS priced_since, arg_max(price, load_seq) AS price
    FROM staged_products WHERE price IS NOT NULL GROUP BY ALL)
SELECT sale_id, f.product_id, date_id, f.quantity::DOUBLE AS quantity, f.amount::DOUBLE AS amount,
       price::DOUBLE AS list_price, priced_since,
       ({exact_product("f.quantity", "price")} - f.amount)::DOUBLE AS discount
FROM facts f ASOF LEFT JOIN prices p ON p.product_id = f.product_id AND priced_since <= date_id"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {STAR_SCHEMA_CTES},
monthly AS (
    SELECT date_trunc('month', date_id)::DATE AS month_start, category, product_id, sum(amount) AS earned
    FROM categorized GROUP BY ALL)
SELECT month_start, category, (row_number() OVER (shelf ORDER BY earned DESC, product_id))::INT AS place,
       product_id, earned::DOUBLE AS revenue,
       earned::DOUBLE / nullif(sum(earned) OVER shelf, 0)::DOUBLE AS category_share
FROM monthly
WINDOW shelf AS (PARTITION BY month_start, category)
QUALIFY place <= 5"""

PRODUCT_ABC_CLASSES = f"""
WITH earners AS (SELECT product_id, {REVENUE} AS earned FROM shop_order_items GROUP BY 1 HAVING earned > 0),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(earned) OVER best_first AS through,
           sum(earned) OVER () AS overall
    FROM earners
    WINDOW best_first AS (ORDER BY earned DESC, product_id))
SELECT product_id, earned::DOUBLE AS revenue, place, through::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (through - earned) < 80 * overall THEN 'A'
            WHEN 100 * (through - earned) < 95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

STOCK_COVER = f"""
WITH sold AS (
    SELECT product_id, max(order_date) AS last_sold,
           sum(quantity) FILTER (order_date > (SELECT max(order_date) - 90 FROM shop_orders)) AS units
    FROM shop_order_items JOIN shop_orders USING (order_id) GROUP BY 1),
stocked AS (SELECT product_id, price, coalesce(stock_quantity, 0) AS stock FROM shop_products)
SELECT product_id, stock AS stock_quantity, coalesce(units, 0)::BIGINT AS units_sold,
       CASE WHEN units > 0 THEN stock::DOUBLE * 90 / units END AS days_of_cover,
       {exact_product("stock", "price")}::DOUBLE AS stock_value, last_sold
FROM stocked LEFT JOIN sold USING (product_id)"""

REVENUE_BRIDGE = f"""
WITH {STAR_SCHEMA_CTES},
years AS (SELECT year(date_id)::INT AS year FROM facts INTERSECT SELECT year(date_id)::INT + 1 FROM facts),
compared AS (
    SELECT year, category, product_id,
           sum(if(year(date_id) < year, quantity, 0)) AS q0, sum(if(year(date_id) < year, amount, 0)) AS r0,
           sum(if(year(date_id) = year, quantity, 0)) AS q1, sum(if(year(date_id) = year, amount, 0)) AS r1
    FROM categorized JOIN years ON year(date_id) IN (year - 1, year) GROUP BY 1, 2, 3)
SELECT year, category, sum(r0)::DOUBLE AS previous_revenue, sum(r1)::DOUBLE AS revenue,
       sum(if(q0 > 0 AND q1 > 0, (q1 - q0) / q0 * r0, 0)) AS volume_effect,
       sum(if(q0 > 0 AND q1 > 0, r1 - q1 / q0 * r0, 0)) AS price_effect,
       sum(if(q0 <= 0 AND q1 > 0, r1 - r0, 0))::DOUBLE AS gained_effect,
       sum(if(q0 > 0 AND q1 <= 0, r1 - r0, 0))::DOUBLE AS lost_effect,
       sum(if(q0 <= 0 AND q1 <= 0, r1 - r0, 0))::DOUBLE AS other_effect
FROM compared GROUP BY ALL"""
