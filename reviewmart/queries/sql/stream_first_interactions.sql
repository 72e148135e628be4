-- The message with the lowest number for each user and item.
SELECT user_id, parent_asin, feed_id, received_at, if(isnan(rating), NULL, rating) AS rating, timestamp
FROM review_feed
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, parent_asin ORDER BY feed_id) = 1
