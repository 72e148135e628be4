-- What each user step and the item step after it drop and leave.
WITH RECURSIVE remaining AS (
    SELECT 0 AS step, review_id, category, user_id, parent_asin, rating FROM reviews WHERE rating BETWEEN 1 AND 5
    UNION ALL
    SELECT step + 1, review_id, category, user_id, parent_asin, rating
    FROM (SELECT *, if(step % 2 = 0, user_id, parent_asin) AS id FROM remaining WHERE step < 20)
    QUALIFY count(id) OVER (PARTITION BY id) >= 5
), sizes AS (
    SELECT step, count(review_id) AS n, count(DISTINCT user_id) AS users, count(DISTINCT parent_asin) AS items
    FROM range(21) AS steps (step) LEFT JOIN remaining USING (step)
    GROUP BY step
)
SELECT
    (step // 2)::INT AS round_no,
    lag(n, 2) OVER earlier - lag(n) OVER earlier AS dropped_by_user,
    lag(n) OVER earlier - n AS dropped_by_item,
    n AS rows_left,
    users AS users_left,
    items AS items_left,
    lag(n, 2) OVER earlier = n AS converged
FROM sizes
WINDOW earlier AS (ORDER BY step)
QUALIFY step % 2 = 0 AND lag(n, 2) OVER earlier <> lag(n, 4, 0) OVER earlier
