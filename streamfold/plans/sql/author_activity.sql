-- Per exact author name: reviews, average valid rating, total likes.
SELECT author_name, count(*) AS reviews,
       avg(CASE WHEN review_rating BETWEEN 1 AND 5 THEN review_rating END) AS avg_rating,
       CAST(coalesce(sum(review_likes), 0) AS BIGINT) AS total_likes
FROM review_current WHERE review_id IS NOT NULL AND author_name IS NOT NULL GROUP BY author_name
