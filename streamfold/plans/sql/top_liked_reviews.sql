-- The ten most-liked current reviews, ties by review id.
SELECT CAST(row_number() OVER (ORDER BY review_likes DESC, review_id ASC) AS INTEGER) AS rank,
       review_id, review_likes, review_rating, author_name
FROM review_current WHERE review_id IS NOT NULL AND review_likes IS NOT NULL
ORDER BY review_likes DESC, review_id ASC LIMIT 10
