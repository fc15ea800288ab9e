"""DuckDB reference implementations of the queries, used to compute expected results in tests."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, NULL AS row_no, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, row_number() OVER (), doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT is_item, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS MATERIALIZED (
    SELECT id::VARCHAR AS item, least(len(words), 10) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 8, 2)), lambda place: array_to_string(words[place:place + 9], ' '))) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), places AS (
    SELECT row_no, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
        range(1, len(words) - width + 2), lambda n: array_to_string(words[n:n + width - 1], ' '))) AS phrase
    FROM split, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT row_no, item, unnest(range(place, place + width)) AS word FROM places JOIN windows USING (width, phrase)
    )
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE NOT is_item
"""
