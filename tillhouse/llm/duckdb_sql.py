"""DuckDB reference queries that give exact results for the corpus queries expressible in plain SQL."""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
), judged AS (
    SELECT doc_id, squeezed,
           first_value(doc_id) OVER (PARTITION BY squeezed ORDER BY code_points DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY squeezed) AS group_size
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(squeezed) AS text_sha256 FROM judged
"""
