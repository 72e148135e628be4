-- The user and item pairs with more than one review.
SELECT
    min(review_id) AS first_review_id,
    user_id,
    parent_asin,
    max(review_id) AS last_review_id,
    count(*) - 1 AS extra_rows,
    count(DISTINCT if(isnan(rating), NULL, rating)) AS distinct_ratings
FROM reviews
GROUP BY user_id, parent_asin
HAVING count(*) > 1
