"""DuckDB reference implementations of the corpus queries expressible in plain SQL, used by tests to verify results."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY content)
"""

SIMILAR_DOCUMENT_COMPONENTS = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT number, doc_id, list_distinct(
        [array_to_string(words[i : i + 3], ' ') FOR i IN range(1, least(len(words), greatest(len(words) - 3, 1)) + 1)]
    ) AS shingles
    FROM worded
), entries AS MATERIALIZED (
    SELECT number, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.number AS origin, b.number AS target
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.number, b.number, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(number, doc_id) AS (
    SELECT number, doc_id FROM sets
    UNION
    SELECT target, doc_id FROM reached JOIN links ON origin = number
)
SELECT sets.doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT number, min(doc_id) AS component_id FROM reached GROUP BY number) USING (number)
"""
