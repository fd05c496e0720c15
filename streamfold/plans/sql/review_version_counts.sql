-- Raw versions, distinct versions, load span and top like count per review id.
WITH r AS (SELECT * FROM review_history WHERE review_id IS NOT NULL)
SELECT review_id, count(*) AS versions,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM r r2 WHERE r2.review_id = r.review_id)) AS distinct_versions,
       min("current_timestamp") AS first_loaded, max("current_timestamp") AS last_loaded,
       max(review_likes) AS max_likes
FROM r GROUP BY review_id
