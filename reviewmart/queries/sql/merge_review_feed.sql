-- The first row of each pair, stored reviews before feed messages.
SELECT user_id, parent_asin, origin, category, if(isnan(rating), NULL, rating) AS rating, title, text, timestamp
FROM (SELECT *, 'reviews' AS origin FROM reviews UNION ALL BY NAME SELECT *, 'feed' AS origin FROM review_feed)
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, parent_asin ORDER BY review_id NULLS LAST, feed_id) = 1
