-- Records of the two review topics, decoded, all offsets.
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp",
       "timestampType", headers
FROM review_messages
WHERE topic IN ('reviews.store.v1', 'reviews.store.retry')
