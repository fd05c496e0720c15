-- Every row and column of the raw history.
SELECT * FROM review_history
