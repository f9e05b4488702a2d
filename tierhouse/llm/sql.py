"""DuckDB reference queries for corpus jobs expressible in SQL. Tests compare each job's output with its query."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
), grouped AS (
    SELECT doc_id, body, count(*) OVER (PARTITION BY body) AS group_size,
           first_value(doc_id) OVER (PARTITION BY body ORDER BY length DESC, doc_id) AS keep_id
    FROM normalised
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256 FROM grouped
"""
