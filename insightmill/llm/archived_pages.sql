WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS hex_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id,
       strlen(payload)::BIGINT AS payload_bytes,
       -- Five hexadecimal digits are four digits in base 32.
       array_to_string([
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                  1 + ((('0x' || substr(hex_digest, 1 + 5 * (digit // 4), 5))::BIGINT
                        >> (15 - 5 * (digit % 4))) & 31), 1)
           FOR digit IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
