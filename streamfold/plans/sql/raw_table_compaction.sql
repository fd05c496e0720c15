-- Every raw row with the UTC date of its load.
SELECT key, review_id, author_name, review_text, review_rating, review_likes, author_app_version, review_timestamp, "current_timestamp",
  CAST("current_timestamp" AT TIME ZONE 'UTC' AS DATE) AS load_date
FROM review_history
