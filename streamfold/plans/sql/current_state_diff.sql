-- Stored state versus newest raw rows: only_old, only_new, same or changed.
WITH n AS (SELECT * FROM (SELECT key, review_id, author_name, review_text, review_rating, review_likes, author_app_version, review_timestamp, "current_timestamp"
  FROM review_history
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_timestamp DESC NULLS LAST, "current_timestamp" DESC NULLS LAST, review_likes DESC NULLS LAST, author_name DESC NULLS LAST, review_text DESC NULLS LAST, review_rating DESC NULLS LAST, author_app_version DESC NULLS LAST, key DESC NULLS LAST) = 1) x WHERE review_id IS NOT NULL),
o AS (SELECT * FROM review_current WHERE review_id IS NOT NULL),
ids AS (SELECT review_id FROM o UNION SELECT review_id FROM n)
SELECT ids.review_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM n WHERE n.review_id = ids.review_id) THEN 'only_old'
            WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.review_id = ids.review_id) THEN 'only_new'
            WHEN NOT EXISTS (SELECT 1 FROM o JOIN n ON o.review_id = n.review_id
                             WHERE o.review_id = ids.review_id AND NOT (o.key IS NOT DISTINCT FROM n.key AND o.author_name IS NOT DISTINCT FROM n.author_name AND o.review_text IS NOT DISTINCT FROM n.review_text AND o.review_rating IS NOT DISTINCT FROM n.review_rating AND o.review_likes IS NOT DISTINCT FROM n.review_likes AND o.author_app_version IS NOT DISTINCT FROM n.author_app_version AND o.review_timestamp IS NOT DISTINCT FROM n.review_timestamp)) THEN 'same'
            ELSE 'changed' END AS change
FROM ids
