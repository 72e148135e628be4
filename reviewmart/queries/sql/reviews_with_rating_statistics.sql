-- Each review with the rating statistics of its user and its item.
WITH rated AS (
    SELECT user_id, parent_asin, if(isnan(rating), NULL, rating) AS rating FROM reviews
), sides AS (
    SELECT 'user' AS side, user_id AS id, rating FROM rated WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'item', parent_asin, rating FROM rated WHERE parent_asin IS NOT NULL
), figures AS (
    SELECT side, id, count(rating) AS n, round_even(avg(rating), 3) AS mean, round_even(stddev_samp(rating), 3) AS std
    FROM sides
    GROUP BY side, id
)
SELECT
    review_id,
    users.n AS user_rating_count, users.mean AS user_rating_mean, users.std AS user_rating_std,
    items.n AS item_rating_count, items.mean AS item_rating_mean, items.std AS item_rating_std
FROM reviews
LEFT JOIN figures AS users ON users.side = 'user' AND users.id = user_id
LEFT JOIN figures AS items ON items.side = 'item' AND items.id = parent_asin
