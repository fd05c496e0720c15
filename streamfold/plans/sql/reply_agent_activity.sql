-- Per reply agent and UTC day of replied_at: replies, reviews answered, dead-letter share.
WITH r AS (
  SELECT json_extract_string(value, '$.agent') AS agent,
         CAST(CASE
    WHEN regexp_full_match(regexp_replace(json_extract_string(value, '$.replied_at'),
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN timezone('UTC', try_strptime(regexp_replace(json_extract_string(value, '$.replied_at'),
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '%Y-%m-%d %H:%M:%S'))
    WHEN regexp_full_match(regexp_replace(json_extract_string(value, '$.replied_at'),
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}')
      THEN timezone('UTC', try_strptime(rpad(regexp_replace(json_extract_string(value, '$.replied_at'),
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), 26, '0'), '%Y-%m-%d %H:%M:%S.%f'))
    WHEN regexp_full_match(regexp_replace(json_extract_string(value, '$.replied_at'),
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
      THEN timezone('UTC', try_strptime(regexp_replace(json_extract_string(value, '$.replied_at'),
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '%Y-%m-%dT%H:%M:%SZ'))
    WHEN regexp_full_match(regexp_replace(json_extract_string(value, '$.replied_at'),
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '\d{12,13}')
      THEN timezone('UTC', epoch_ms(CAST(regexp_replace(json_extract_string(value, '$.replied_at'),
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS BIGINT)))
  END AS DATE) AS day,
         coalesce(key, json_extract_string(value, '$.review_id')) AS review_id,
         coalesce(topic = 'reviews.replies.dlq', FALSE) AS to_dead_letter
  FROM reply_outbox WHERE value IS NOT NULL)
SELECT agent, day, count(*) AS replies, count(DISTINCT review_id) AS reviews,
       count(*) FILTER (WHERE to_dead_letter) / count(*) AS dead_letter_share
FROM r WHERE agent IS NOT NULL AND day IS NOT NULL
GROUP BY agent, day
