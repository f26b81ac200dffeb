"""Reference DuckDB SQL used by the tests to verify the results of the exact corpus queries."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_SPLIT_CTE = f"split AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format('text')} AS words FROM documents)"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _ngram_ctes(width: int) -> str:
    return f"""placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split
), runs AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run
    FROM placed
)"""


# The counts and base rules of ``divergence_quality``.
BASE_QUALITY_COUNTS = rf"""
WITH {_SPLIT_CTE}, {_ngram_ctes(3)}, repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM (
            SELECT * FROM runs WHERE place + 2 <= n QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
    GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)"""

REPEATED_SPAN_REMOVAL = f"""
WITH {_SPLIT_CTE}, {_ngram_ctes(20)}, judged AS (
    SELECT doc_id, place, word,
        place + 19 <= n AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS seen
    FROM runs
), covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
), totals AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM (SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
          FROM covered)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256,
    coalesce(n_spans, 0)::INTEGER AS n_spans
FROM split LEFT JOIN totals USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_LOWER_CASE)} AS words FROM documents), {_ngram_ctes(5)},
shingles AS (SELECT DISTINCT doc_id, run FROM runs WHERE place + 4 <= n OR place = 1),
sizes AS (SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n FROM shingles one JOIN shingles other USING (run)
    GROUP BY ALL),
links AS (SELECT a, b FROM common JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common.n >= 85 * (one.n + other.n - common.n)),
reach AS (SELECT doc_id, doc_id AS reached FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n"""

ARCHIVED_CAPTURES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked"""
