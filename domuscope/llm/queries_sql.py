"""DuckDB reference implementations of the corpus queries that can be expressed in SQL, written from their definitions."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.reached = links.doc_id
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

BENCHMARK_OVERLAP = f"""
WITH
items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS content
    FROM items WHERE len(words) > 0
),
split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
stretches AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS content
    FROM split JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hits AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + width)) AS word
    FROM stretches JOIN windows USING (width, content)
),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
"""
