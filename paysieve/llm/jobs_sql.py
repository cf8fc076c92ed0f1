"""DuckDB reference queries for corpus jobs that are fully expressible in SQL. Tests compare job output against them."""

NGRAM_JACCARD_JOIN = r"""
WITH RECURSIVE
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (
    SELECT node, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT node,
        concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM places
    WINDOW text AS (PARTITION BY node ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)),
sizes AS (SELECT node, count(*) AS size FROM shingles GROUP BY node),
shared AS (
    SELECT one.node, other.node AS partner, count(*) AS n_shared
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.node, partner
    FROM shared JOIN sizes one ON one.node = shared.node JOIN sizes other ON other.node = partner
    WHERE 100 * n_shared >= 85 * (one.size + other.size - n_shared)),
degrees AS (SELECT node, count(*) AS degree FROM links WHERE node <> partner GROUP BY node),
reached (node, id) AS (
    SELECT node, doc_id FROM texts
    UNION
    SELECT partner, id FROM reached JOIN links USING (node))
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(id) AS component_id, coalesce(degree, 0) AS n_links
FROM texts JOIN reached USING (node) LEFT JOIN sizes USING (node) LEFT JOIN degrees USING (node)
GROUP BY node, doc_id, size, degree
"""
