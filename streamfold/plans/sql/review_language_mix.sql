-- Review messages per UTC day of review time and payload language tag.
WITH j AS (
  SELECT decode(value) AS v FROM review_messages
  WHERE topic IN ('reviews.store.v1', 'reviews.store.retry') AND value IS NOT NULL),
r AS (
  SELECT json_extract_string(v, '$.review_timestamp') AS rt, json_extract_string(v, '$.lang') AS lang
  FROM j WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
d AS (SELECT CAST(CASE
    WHEN regexp_full_match(regexp_replace(rt,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN timezone('UTC', try_strptime(regexp_replace(rt,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '%Y-%m-%d %H:%M:%S'))
    WHEN regexp_full_match(regexp_replace(rt,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}')
      THEN timezone('UTC', try_strptime(rpad(regexp_replace(rt,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), 26, '0'), '%Y-%m-%d %H:%M:%S.%f'))
    WHEN regexp_full_match(regexp_replace(rt,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
      THEN timezone('UTC', try_strptime(regexp_replace(rt,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '%Y-%m-%dT%H:%M:%SZ'))
    WHEN regexp_full_match(regexp_replace(rt,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), '\d{12,13}')
      THEN timezone('UTC', epoch_ms(CAST(regexp_replace(rt,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS BIGINT)))
  END AS DATE) AS day, lang FROM r)
SELECT day, lang, count(*) AS messages FROM d WHERE day IS NOT NULL GROUP BY day, lang
