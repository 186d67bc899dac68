"""Unoptimized DuckDB reference SQL defining the expected results of some corpus queries."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = rf"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents"""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY content) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised"""

# Assumes doc_id is unique and non-null.
NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE worded AS ({_WORDS_SQL}),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS place FROM worded)
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),
reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = reached_id
)
SELECT doc_id,
       coalesce(size, 0) AS n_shingles,
       component_id,
       if(size > 0, min(doc_id) OVER (PARTITION BY text), doc_id) AS text_id
FROM documents
JOIN (SELECT doc_id, min(reached_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN sizes USING (doc_id)"""
