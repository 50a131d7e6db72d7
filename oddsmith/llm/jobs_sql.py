"""Reference DuckDB SQL for the expected output of the page archiving job, over a view named ``pages``."""

# The base-32 alphabet of RFC 4648.
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

ARCHIVED_PAYLOADS = f"""
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['{_BASE32_ALPHABET}'[('0b' || substr(bits, 5 * digit + 1, 5))::INT + 1] FOR digit IN range(32)], ''
       ) AS payload_digest,
       CASE page_id WHEN original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM (SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits, max(page_id) OVER (PARTITION BY payload) AS original
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""
