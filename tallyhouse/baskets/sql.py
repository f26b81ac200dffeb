"""Brute-force DuckDB reference SQL for the basket queries. The tests compare each query against its reference."""

_BASKET_CTES = """
members AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
links AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL)"""
_BASKET_COUNT_SQL = "(SELECT count(DISTINCT order_id) FROM members)"

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_BASKET_CTES},
support AS (SELECT product_id, count(*) AS holders FROM members GROUP BY 1)
SELECT product_a, product_b, baskets, baskets / a.holders AS confidence_a_to_b,
       baskets / b.holders AS confidence_b_to_a, baskets * {_BASKET_COUNT_SQL} / (a.holders * b.holders) AS lift
FROM links JOIN support a ON a.product_id = product_a JOIN support b ON b.product_id = product_b
WHERE product_a < product_b AND baskets >= 3"""


def _frequent_itemsets_cte(size: int) -> str:
    return f"""
sets_{size} AS (
    SELECT order_id, list_append(s.items, product_id) AS items,
           count(*) OVER (PARTITION BY s.items, product_id) AS baskets
    FROM sets_{size - 1} s JOIN members USING (order_id)
    WHERE product_id > s.items[-1]
    QUALIFY count(*) OVER (PARTITION BY s.items, product_id) >= greatest(5, {_BASKET_COUNT_SQL} / 2000))"""


FREQUENT_PRODUCT_SETS = f"""
WITH {_BASKET_CTES},
sets_1 AS (SELECT order_id, [product_id] AS items FROM members), {", ".join(map(_frequent_itemsets_cte, (2, 3, 4)))}
SELECT DISTINCT array_to_string(items, ',') AS products, len(items)::INT AS set_size, baskets,
       baskets / {_BASKET_COUNT_SQL} AS support
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4)"""


def _pagerank_iteration_cte(number: int) -> str:
    return f"""
scores_{number} AS (
    SELECT product_b AS product_id,
           0.15 / (SELECT count(*) FROM linked) + 0.85 * sum(score * baskets / weight) AS score
    FROM scores_{number - 1} JOIN linked USING (product_id) JOIN links ON product_a = product_id
    GROUP BY product_b)"""


PRODUCT_COPURCHASE_RANK = f"""
WITH {_BASKET_CTES},
linked AS (SELECT product_a AS product_id, count(*) AS neighbours, sum(baskets) AS weight FROM links GROUP BY 1),
scores_0 AS (SELECT product_id, 1 / count(*) OVER () AS score FROM linked),
{", ".join(map(_pagerank_iteration_cte, range(1, 21)))}
SELECT product_id, neighbours, score FROM linked JOIN scores_20 USING (product_id)"""
