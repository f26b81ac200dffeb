"""What the name matching returns, by brute force in DuckDB's SQL. The tests compare the query with it."""

from tallyhouse.functions.sql import WHITESPACE_PATTERN, value

NEAR_DUPLICATE_PRODUCTS = f"""
WITH names AS (
    SELECT DISTINCT trim(regexp_replace(lower({value("product_name")}), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ') AS name
    FROM products_raw),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, substr(name, unnest(range(1, length(name) - 1)), 3) AS gram FROM names))
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""
