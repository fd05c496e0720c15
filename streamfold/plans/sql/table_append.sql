-- History rows loaded before 2024-05-15, then those loaded from 2024-05-01 on, both kept.
SELECT key, review_id, author_name, review_text, review_rating, review_likes, author_app_version, review_timestamp, "current_timestamp" FROM review_history WHERE "current_timestamp" < TIMESTAMPTZ '2024-05-15 00:00:00+00'
UNION ALL
SELECT key, review_id, author_name, review_text, review_rating, review_likes, author_app_version, review_timestamp, "current_timestamp" FROM review_history WHERE "current_timestamp" >= TIMESTAMPTZ '2024-05-01 00:00:00+00'
