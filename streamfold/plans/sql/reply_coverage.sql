-- Per star rating: current reviews, those with a queued reply, and the share.
WITH replied AS (SELECT DISTINCT key FROM reply_outbox WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT c.review_rating, count(*) AS reviews, count(r.key) AS replied, count(r.key) / count(*) AS share
FROM review_current c LEFT JOIN replied r ON r.key = c.review_id
WHERE c.review_id IS NOT NULL GROUP BY c.review_rating
