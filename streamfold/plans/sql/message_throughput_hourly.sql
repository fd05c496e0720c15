-- Messages and distinct (partition, offset) positions per topic and UTC hour.
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS messages,
       count(DISTINCT CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR)) AS positions
FROM review_messages GROUP BY topic, date_trunc('hour', "timestamp")
