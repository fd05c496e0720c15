-- Free-text review time read as a UTC timestamp; surrounding Unicode white space ignored.
WITH r AS (
  SELECT review_id, review_timestamp,
         regexp_replace(review_timestamp,
           '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS s
  FROM review_history)
SELECT review_id, review_timestamp,
  CASE
    WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN timezone('UTC', try_strptime(s, '%Y-%m-%d %H:%M:%S'))
    WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}')
      THEN timezone('UTC', try_strptime(rpad(s, 26, '0'), '%Y-%m-%d %H:%M:%S.%f'))
    WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
      THEN timezone('UTC', try_strptime(s, '%Y-%m-%dT%H:%M:%SZ'))
    WHEN regexp_full_match(s, '\d{12,13}')
      THEN timezone('UTC', epoch_ms(CAST(s AS BIGINT)))
  END AS review_time
FROM r
