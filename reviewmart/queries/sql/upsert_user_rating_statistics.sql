-- Rating statistics per user over the reviews and each message of the feed.
WITH ratings AS (
    SELECT NULL AS feed_id, user_id, if(isnan(rating), NULL, rating) AS rating FROM reviews
    UNION ALL
    SELECT DISTINCT feed_id, user_id, if(isnan(rating), NULL, rating) FROM review_feed
)
SELECT
    user_id,
    CASE count(feed_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change,
    count(rating) AS user_rating_count,
    round_even(avg(rating), 3) AS user_rating_mean,
    round_even(stddev_samp(rating), 3) AS user_rating_std,
    round_even(min(rating), 3) AS user_rating_min,
    round_even(max(rating), 3) AS user_rating_max
FROM ratings
WHERE user_id IS NOT NULL
GROUP BY user_id
