-- Every raw record with key and value decoded from UTF-8 bytes.
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp",
       "timestampType", headers
FROM review_messages
