-- Per topic: rows, distinct positions, replayed copies, producer re-sends.
WITH p AS (
  SELECT topic, "partition", "offset", count(*) AS copies, min(key) AS key, min(value) AS value
  FROM review_messages GROUP BY topic, "partition", "offset")
SELECT topic, CAST(sum(copies) AS BIGINT) AS "rows", count(*) AS positions,
       CAST(sum(copies) - count(*) AS BIGINT) AS replayed,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT key, value FROM p p2 WHERE p2.topic = p.topic) d) AS resent
FROM p GROUP BY topic
