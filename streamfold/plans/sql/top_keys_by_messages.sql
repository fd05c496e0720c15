-- The twenty keys with most messages; share of all rows, NULL keys included in the total.
WITH c AS (SELECT decode(key) AS key, count(*) AS messages FROM review_messages
           WHERE key IS NOT NULL GROUP BY decode(key))
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key ASC) AS INTEGER) AS rank, key, messages,
       messages / (SELECT count(*) FROM review_messages) AS share
FROM c ORDER BY messages DESC, key ASC LIMIT 20
