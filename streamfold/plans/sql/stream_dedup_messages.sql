-- One decoded record per topic position (copies at a position are identical).
SELECT DISTINCT * FROM (SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp",
       "timestampType", headers
FROM review_messages) d
