-- Per star rating: replied current reviews and the delay from review time to first reply.
WITH replies AS (
  SELECT coalesce(key, json_extract_string(value, '$.review_id')) AS review_id,
         CASE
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
  END AS replied_at
  FROM reply_outbox WHERE value IS NOT NULL),
reviews AS (
  SELECT review_id, review_rating, CASE
    WHEN regexp_full_match(regexp_replace(review_timestamp,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN timezone('UTC', try_strptime(regexp_replace(review_timestamp,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '%Y-%m-%d %H:%M:%S'))
    WHEN regexp_full_match(regexp_replace(review_timestamp,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}')
      THEN timezone('UTC', try_strptime(rpad(regexp_replace(review_timestamp,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), 26, '0'), '%Y-%m-%d %H:%M:%S.%f'))
    WHEN regexp_full_match(regexp_replace(review_timestamp,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
      THEN timezone('UTC', try_strptime(regexp_replace(review_timestamp,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '%Y-%m-%dT%H:%M:%SZ'))
    WHEN regexp_full_match(regexp_replace(review_timestamp,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '\d{12,13}')
      THEN timezone('UTC', epoch_ms(CAST(regexp_replace(review_timestamp,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS BIGINT)))
  END AS reviewed_at
  FROM review_current WHERE review_id IS NOT NULL),
firsts AS (
  SELECT r.review_id, r.review_rating, r.reviewed_at, min(a.replied_at) AS first_reply
  FROM reviews r JOIN replies a ON r.review_id = a.review_id AND a.replied_at >= r.reviewed_at
  GROUP BY ALL)
SELECT review_rating, count(*) AS replied_reviews,
       avg(epoch_us(first_reply) - epoch_us(reviewed_at)) / 1e6 AS avg_latency_seconds,
       max(epoch_us(first_reply) - epoch_us(reviewed_at)) / 1e6 AS max_latency_seconds
FROM firsts GROUP BY review_rating
