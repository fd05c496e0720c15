-- Decoded records of the main review topic.
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp",
       "timestampType", headers
FROM review_messages
WHERE topic = 'reviews.store.v1'
