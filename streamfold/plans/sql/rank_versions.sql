-- Every raw history row numbered newest first within its review_id.
SELECT key, review_id, author_name, review_text, review_rating, review_likes, author_app_version, review_timestamp, "current_timestamp",
       CAST(row_number() OVER (PARTITION BY review_id ORDER BY review_timestamp DESC NULLS LAST, "current_timestamp" DESC NULLS LAST, review_likes DESC NULLS LAST, author_name DESC NULLS LAST, review_text DESC NULLS LAST, review_rating DESC NULLS LAST, author_app_version DESC NULLS LAST, key DESC NULLS LAST) AS INTEGER) AS version_rank
FROM review_history
