-- Null-safe upsert that keeps a target row whose review time is newer.
WITH s AS (
  SELECT *, TRUE AS hit FROM (SELECT key, review_id, author_name, review_text, review_rating, review_likes, author_app_version, review_timestamp, "current_timestamp"
  FROM review_history
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_timestamp DESC NULLS LAST, "current_timestamp" DESC NULLS LAST, review_likes DESC NULLS LAST, author_name DESC NULLS LAST, review_text DESC NULLS LAST, review_rating DESC NULLS LAST, author_app_version DESC NULLS LAST, key DESC NULLS LAST) = 1) latest_rows
)
SELECT CASE WHEN s.hit IS NOT NULL AND (t.review_timestamp IS NULL OR (s.review_timestamp IS NOT NULL AND s.review_timestamp >= t.review_timestamp)) THEN s.key ELSE t.key END AS key,
       CASE WHEN s.hit IS NOT NULL AND (t.review_timestamp IS NULL OR (s.review_timestamp IS NOT NULL AND s.review_timestamp >= t.review_timestamp)) THEN s.review_id ELSE t.review_id END AS review_id,
       CASE WHEN s.hit IS NOT NULL AND (t.review_timestamp IS NULL OR (s.review_timestamp IS NOT NULL AND s.review_timestamp >= t.review_timestamp)) THEN s.author_name ELSE t.author_name END AS author_name,
       CASE WHEN s.hit IS NOT NULL AND (t.review_timestamp IS NULL OR (s.review_timestamp IS NOT NULL AND s.review_timestamp >= t.review_timestamp)) THEN s.review_text ELSE t.review_text END AS review_text,
       CASE WHEN s.hit IS NOT NULL AND (t.review_timestamp IS NULL OR (s.review_timestamp IS NOT NULL AND s.review_timestamp >= t.review_timestamp)) THEN s.review_rating ELSE t.review_rating END AS review_rating,
       CASE WHEN s.hit IS NOT NULL AND (t.review_timestamp IS NULL OR (s.review_timestamp IS NOT NULL AND s.review_timestamp >= t.review_timestamp)) THEN s.review_likes ELSE t.review_likes END AS review_likes,
       CASE WHEN s.hit IS NOT NULL AND (t.review_timestamp IS NULL OR (s.review_timestamp IS NOT NULL AND s.review_timestamp >= t.review_timestamp)) THEN s.author_app_version ELSE t.author_app_version END AS author_app_version,
       CASE WHEN s.hit IS NOT NULL AND (t.review_timestamp IS NULL OR (s.review_timestamp IS NOT NULL AND s.review_timestamp >= t.review_timestamp)) THEN s.review_timestamp ELSE t.review_timestamp END AS review_timestamp,
       CASE WHEN s.hit IS NOT NULL AND (t.review_timestamp IS NULL OR (s.review_timestamp IS NOT NULL AND s.review_timestamp >= t.review_timestamp)) THEN TIMESTAMPTZ '2024-07-20 00:00:00+00' ELSE t."current_timestamp" END AS "current_timestamp"
FROM review_current t LEFT JOIN s ON t.review_id IS NOT DISTINCT FROM s.review_id
UNION ALL
SELECT s.key, s.review_id, s.author_name, s.review_text, s.review_rating, s.review_likes, s.author_app_version, s.review_timestamp, TIMESTAMPTZ '2024-07-20 00:00:00+00'
FROM s WHERE NOT EXISTS (SELECT 1 FROM review_current t WHERE t.review_id IS NOT DISTINCT FROM s.review_id)
