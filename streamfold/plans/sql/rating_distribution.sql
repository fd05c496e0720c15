-- Current reviews per star rating, NULL and out-of-range kept.
SELECT review_rating, count(*) AS reviews FROM review_current
WHERE review_id IS NOT NULL GROUP BY review_rating
