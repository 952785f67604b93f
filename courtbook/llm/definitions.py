"""Reference DuckDB queries that define corpus job output, written for clarity rather than speed."""

REPEATED_SPANS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
positions AS (
    SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
windows AS (
    SELECT doc, word, place,
           CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM positions
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (
    SELECT doc, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
),
judged AS (
    SELECT doc, word, place,
           bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM starts
),
kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remainder
    FROM judged
    WHERE NOT removed
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(remainder, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc)
"""

WEB_ARCHIVES_SQL = """
WITH captures AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
),
ranked AS (
    SELECT page_id, strlen(payload) AS payload_bytes,
           unhex(sha1(payload))::BIT::VARCHAR AS bits,
           row_number() OVER equal AS place, first_value(page_id) OVER equal AS response_id
    FROM captures
    WINDOW equal AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, start, 5))::INTEGER + 1]
           FOR start IN range(1, 160, 5)
       ], '') AS payload_digest,
       CASE WHEN place = 1 THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN place > 1 THEN response_id END AS refers_to
FROM ranked
"""
