-- First rule each raw row breaks before a refresh, NULL when valid.
SELECT key, review_id, review_rating, "current_timestamp",
       CASE WHEN review_id IS NULL AND author_name IS NULL AND review_text IS NULL AND review_rating IS NULL
                 AND review_likes IS NULL AND author_app_version IS NULL AND review_timestamp IS NULL THEN 'no_payload'
            WHEN review_id IS NULL THEN 'no_review_id'
            WHEN review_rating IS NOT NULL AND (review_rating < 1 OR review_rating > 5) THEN 'rating_out_of_range'
       END AS reason
FROM review_history
