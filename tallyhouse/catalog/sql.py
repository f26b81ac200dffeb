"""DuckDB reference SQL for the catalog queries. The tests compare each query against its reference."""

from tallyhouse.warehouse.sql import STAR_SCHEMA_CTES

CATALOG_CTES = """
flat_reviews AS (
    SELECT doc_no, place::INT AS review_no, product_id,
           review.reviewer, review.rating, review.comment_text, review.review_ts
    FROM (SELECT *, unnest(reviews) AS review, generate_subscripts(reviews, 1) AS place FROM product_catalog)),
first_documents AS (
    FROM product_catalog WHERE product_id IS NOT NULL
    QUALIFY doc_no = min(doc_no) OVER (PARTITION BY product_id))"""

CATALOG_FIND = """
SELECT name, price::DOUBLE AS price, stock FROM product_catalog WHERE category = 'Electronics' AND price < 50000"""

CATALOG_REVIEWS = f"WITH {CATALOG_CTES} SELECT * FROM flat_reviews"

CATALOG_TOP_RATED = f"""
WITH {CATALOG_CTES},
pooled AS (SELECT min(doc_no) AS doc_no, avg(rating) AS avg_rating FROM flat_reviews GROUP BY product_id)
SELECT product_id, name, avg_rating FROM pooled JOIN product_catalog USING (doc_no) WHERE avg_rating >= 4"""

CATALOG_CATEGORY_PRICES = """
SELECT category, avg(price)::DOUBLE AS avg_price, count(*) AS product_count
FROM product_catalog
GROUP BY ALL
ORDER BY avg_price DESC NULLS LAST, category NULLS FIRST"""

CATALOG_SPEC_FACETS = """
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY category) AS category_size FROM product_catalog),
entries AS (SELECT *, unnest(map_keys(specs)) AS spec_key, unnest(map_values(specs)) AS spec_value FROM sized)
SELECT category, spec_key, spec_value, count(*) AS documents, count(*) FILTER (stock > 0) AS in_stock,
       min(price)::DOUBLE AS min_price, max(price)::DOUBLE AS max_price,
       count(*) / max(category_size) AS category_share
FROM entries
GROUP BY ALL"""

CATALOG_ADD_REVIEWS = f"""
WITH {CATALOG_CTES}
SELECT * FROM flat_reviews
UNION ALL
SELECT doc_no, (coalesce(len(reviews), 0) + row_number() OVER (PARTITION BY doc_no ORDER BY event_id))::INT,
       product_id, reviewer, rating, comment_text, review_ts
FROM (SELECT DISTINCT * FROM review_events) JOIN first_documents USING (product_id)"""

CATALOG_WAREHOUSE_MISMATCHES = f"""
WITH {CATALOG_CTES}, {STAR_SCHEMA_CTES},
compared AS (
    SELECT product_id,
           unnest(CASE WHEN w.load_seq IS NULL THEN ['catalog_only'] WHEN c.doc_no IS NULL THEN ['warehouse_only']
                       ELSE [CASE WHEN c.name IS DISTINCT FROM w.name THEN 'name' END,
                             CASE WHEN c.category IS DISTINCT FROM w.category THEN 'category' END,
                             CASE WHEN c.price IS DISTINCT FROM w.price THEN 'price' END] END) AS issue,
           c.price::DOUBLE AS catalog_price, w.price::DOUBLE AS warehouse_price
    FROM first_documents c FULL JOIN products w USING (product_id))
SELECT * FROM compared WHERE issue IS NOT NULL"""

RATING_VERSUS_SALES = f"""
WITH {CATALOG_CTES}, {STAR_SCHEMA_CTES},
rated AS (
    SELECT product_id, floor(avg(rating))::INT AS stars FROM flat_reviews WHERE rating BETWEEN 1 AND 5 GROUP BY 1)
SELECT category, stars, count(DISTINCT product_id) AS products,
       count(*) FILTER (sale_id IS NULL) AS unsold_products,
       coalesce(sum(quantity), 0)::DOUBLE AS quantity, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM first_documents LEFT JOIN rated USING (product_id) LEFT JOIN facts USING (product_id)
GROUP BY category, stars"""

CATALOG_SUBSTITUTES = f"""
WITH {CATALOG_CTES},
rated AS (SELECT product_id, avg(rating) AS avg_rating FROM flat_reviews GROUP BY 1 HAVING avg_rating >= 4)
SELECT gone.product_id,
       (row_number() OVER (PARTITION BY gone.product_id ORDER BY other.price DESC, other.product_id))::INT AS place,
       gone.price::DOUBLE AS price, other.product_id AS substitute_id, other.price::DOUBLE AS substitute_price,
       avg_rating
FROM first_documents gone
JOIN first_documents other ON other.category = gone.category AND other.price < gone.price AND other.stock > 0
JOIN rated ON rated.product_id = other.product_id
WHERE coalesce(gone.stock, 0) <= 0
QUALIFY place <= 3"""
