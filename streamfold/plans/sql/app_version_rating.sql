-- Per app version (NULL as one group): reviews and average valid rating.
SELECT author_app_version, count(*) AS reviews,
       avg(CASE WHEN review_rating BETWEEN 1 AND 5 THEN review_rating END) AS avg_rating
FROM review_current WHERE review_id IS NOT NULL GROUP BY author_app_version
