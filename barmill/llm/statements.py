"""Reference SQL in the DuckDB dialect, used by the tests to validate query results."""

EXACT_COPY_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
    min(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    row_number() OVER (same_text ORDER BY doc_id NULLS LAST) = 1 AS kept,
    text_sha256
FROM normalised
WINDOW same_text AS (PARTITION BY text_sha256)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), compared AS (
    SELECT page_id,
        strlen(payload) AS payload_bytes,
        sha1(payload) AS payload_digest,
        IF(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM compared
"""
