-- Byte-size statistics of non-NULL payloads per topic.
SELECT topic, count(*) AS messages, CAST(min(octet_length(value)) AS BIGINT) AS min_bytes,
       CAST(max(octet_length(value)) AS BIGINT) AS max_bytes, avg(octet_length(value)) AS avg_bytes,
       count(*) FILTER (WHERE octet_length(value) > 65536) AS over_64k
FROM review_messages WHERE value IS NOT NULL GROUP BY topic
