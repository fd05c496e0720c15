-- The outbox unchanged except the partition narrowed to int.
SELECT key, value, topic, CAST("partition" AS INTEGER) AS "partition", headers FROM reply_outbox
