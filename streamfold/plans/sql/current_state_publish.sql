-- Every current review with an id, keyed by its review id.
SELECT review_id AS key, review_id, author_name, review_text, review_rating, review_likes,
       author_app_version, review_timestamp, "current_timestamp"
FROM review_current WHERE review_id IS NOT NULL
