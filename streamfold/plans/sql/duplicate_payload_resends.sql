-- Positions repeating an earlier position's key and value bytes in the same topic.
WITH p AS (
  SELECT topic, "partition", "offset", min(key) AS key, min(value) AS value, min("timestamp") AS ts
  FROM review_messages GROUP BY topic, "partition", "offset"),
n AS (
  SELECT *,
         row_number() OVER w AS copy,
         lag("partition") OVER w AS previous_partition,
         lag("offset") OVER w AS previous_offset,
         lag(ts) OVER w AS previous_ts
  FROM p
  WINDOW w AS (PARTITION BY topic, key, value ORDER BY ts, "partition", "offset"))
SELECT topic, "partition", "offset", decode(key) AS key, previous_partition, previous_offset,
       CAST(floor((epoch_us(ts) - epoch_us(previous_ts)) / 1e6) AS BIGINT) AS seconds_since_previous
FROM n WHERE copy > 1
