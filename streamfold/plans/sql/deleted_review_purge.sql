-- Both tables without the reviews whose key ends in a tombstone.
WITH last_messages AS (
  SELECT decode(key) AS deleted_key, value
  FROM review_messages
  WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, topic DESC, partition DESC, "offset" DESC) = 1
), deleted AS (
  SELECT deleted_key FROM last_messages WHERE value IS NULL
), both_tables AS (
  SELECT 'review_history' AS table_name, * FROM review_history
  UNION ALL BY NAME
  SELECT 'review_current' AS table_name, * FROM review_current
)
SELECT table_name, key, review_id, author_name, review_text, review_rating, review_likes, author_app_version, review_timestamp, "current_timestamp"
FROM both_tables
WHERE (review_id IS NULL OR review_id NOT IN (SELECT deleted_key FROM deleted))
  AND (key IS NULL OR key NOT IN (SELECT deleted_key FROM deleted))
