-- Per header name: rows carrying it, distinct non-NULL values, NULL-valued entries.
WITH r AS (SELECT row_number() OVER () AS rid, headers FROM review_messages),
e AS (SELECT rid, unnest(headers) AS h FROM r)
SELECT h.key AS header_key, count(DISTINCT rid) AS messages, count(DISTINCT h.value) AS distinct_values,
       count(*) FILTER (WHERE h.value IS NULL) AS null_values
FROM e GROUP BY h.key
