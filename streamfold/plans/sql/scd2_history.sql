-- Per review, the periods in which its newest row loaded so far kept the same content.
WITH aged AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_timestamp NULLS FIRST, "current_timestamp", review_likes NULLS FIRST, author_name NULLS FIRST, review_text NULLS FIRST, review_rating NULLS FIRST, author_app_version NULLS FIRST, key NULLS FIRST) AS age
  FROM review_history
  WHERE review_id IS NOT NULL
), states AS (
  SELECT *
  FROM aged
  QUALIFY age = max(age) OVER (PARTITION BY review_id ORDER BY "current_timestamp")
), changes AS (
  SELECT *
  FROM states
  QUALIFY (key, author_name, review_text, review_rating, review_likes, author_app_version, review_timestamp)
    IS DISTINCT FROM lag((key, author_name, review_text, review_rating, review_likes, author_app_version, review_timestamp)) OVER (PARTITION BY review_id ORDER BY "current_timestamp")
)
SELECT key, review_id, author_name, review_text, review_rating, review_likes, author_app_version, review_timestamp,
  "current_timestamp" AS valid_from,
  lead("current_timestamp") OVER (PARTITION BY review_id ORDER BY "current_timestamp") AS valid_to
FROM changes
