-- Every outbox row, sent to the replies topic whatever its own topic says.
SELECT key, value, 'reviews.replies.v1' AS topic, headers FROM reply_outbox
