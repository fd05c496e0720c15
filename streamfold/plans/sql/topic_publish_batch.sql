-- Outbox rows routed by their own topic, NULL topics sent to the replies topic.
SELECT key, value, coalesce(topic, 'reviews.replies.v1') AS topic, headers
FROM reply_outbox
