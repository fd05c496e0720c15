-- kept / inserted / updated per non-NULL review id.
WITH s AS (SELECT key, review_id, author_name, review_text, review_rating, review_likes, author_app_version, review_timestamp, "current_timestamp"
  FROM review_history
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_timestamp DESC NULLS LAST, "current_timestamp" DESC NULLS LAST, review_likes DESC NULLS LAST, author_name DESC NULLS LAST, review_text DESC NULLS LAST, review_rating DESC NULLS LAST, author_app_version DESC NULLS LAST, key DESC NULLS LAST) = 1)
SELECT coalesce(t.review_id, s.review_id) AS review_id,
       CASE WHEN s.review_id IS NULL THEN 'kept' WHEN t.review_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM (SELECT DISTINCT review_id FROM review_current WHERE review_id IS NOT NULL) t
FULL JOIN (SELECT review_id FROM s WHERE review_id IS NOT NULL) s ON t.review_id = s.review_id
