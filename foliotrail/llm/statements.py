"""DuckDB reference SQL defining the expected results of two queries. Written for clarity, not for scale."""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT DISTINCT doc_id, text FROM documents)
), sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[first : first + 4], ' ')
                          FOR first IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id AS doc_id, other.doc_id AS neighbour
    FROM members one JOIN members other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (doc_id) WHERE origin < neighbour
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents
JOIN sets USING (doc_id)
JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

TEXTS_WITHOUT_REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT DISTINCT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), cleaned AS (
    SELECT doc_id,
           count(*) AS n_lines,
           count(*) FILTER (keeper <> doc_id) AS n_dropped,
           string_agg(line, chr(10) ORDER BY place) FILTER (keeper IS NULL OR keeper = doc_id) AS kept
    FROM keyed LEFT JOIN repeated USING (key)
    GROUP BY doc_id
)
SELECT doc_id, n_lines, n_dropped, sha256(coalesce(kept, '')) AS kept_sha256 FROM documents JOIN cleaned USING (doc_id)
"""
