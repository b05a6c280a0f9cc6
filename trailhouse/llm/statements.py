"""DuckDB reference queries for the runs whose output is fully specified."""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(bare) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY bare ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS hex FROM pages
), ranked AS (
    SELECT *, row_number() OVER latest_first AS place,
           first_value(page_id) OVER latest_first AS latest
    FROM payloads
    WINDOW latest_first AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       -- Every five hex digits are four base32 digits.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(hex, 1 + i // 4 * 5, 5))::INTEGER >> (15 - i % 4 * 5)) % 32]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(place = 1, 'response', 'revisit') AS record_type,
       if(place = 1, NULL, latest) AS refers_to
FROM ranked
"""
