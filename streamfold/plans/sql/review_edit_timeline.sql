-- Versions whose text or rating differ from the previous distinct version, plus the first.
WITH d AS (SELECT DISTINCT * FROM review_history WHERE review_id IS NOT NULL),
n AS (
  SELECT *,
         CAST(row_number() OVER w AS INTEGER) AS version,
         lag(review_text) OVER w AS prev_text,
         lag(review_rating) OVER w AS prev_rating
  FROM d
  WINDOW w AS (PARTITION BY review_id ORDER BY review_timestamp ASC NULLS FIRST, "current_timestamp" ASC NULLS FIRST, review_likes ASC NULLS FIRST, author_name ASC NULLS FIRST, review_text ASC NULLS FIRST, review_rating ASC NULLS FIRST, author_app_version ASC NULLS FIRST, key ASC NULLS FIRST))
SELECT review_id, version, review_timestamp, "current_timestamp", prev_rating AS previous_rating, review_rating,
       version > 1 AND review_text IS DISTINCT FROM prev_text AS text_changed,
       version > 1 AND review_rating IS DISTINCT FROM prev_rating AS rating_changed
FROM n
WHERE version = 1 OR review_text IS DISTINCT FROM prev_text OR review_rating IS DISTINCT FROM prev_rating
