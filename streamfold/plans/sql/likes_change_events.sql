-- Like-count change from the previous distinct version, oldest first.
WITH d AS (SELECT DISTINCT * FROM review_history WHERE review_id IS NOT NULL AND review_likes IS NOT NULL)
SELECT review_id, review_timestamp, "current_timestamp", review_likes,
       CAST(review_likes - lag(review_likes) OVER (PARTITION BY review_id ORDER BY review_timestamp ASC NULLS FIRST, "current_timestamp" ASC NULLS FIRST, review_likes ASC NULLS FIRST, author_name ASC NULLS FIRST, review_text ASC NULLS FIRST, review_rating ASC NULLS FIRST, author_app_version ASC NULLS FIRST, key ASC NULLS FIRST) AS INTEGER) AS likes_delta
FROM d
