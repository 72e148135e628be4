-- The reviews left after ten user steps and ten item steps.
WITH RECURSIVE remaining AS (
    SELECT 0 AS step, review_id, category, user_id, parent_asin, rating FROM reviews WHERE rating BETWEEN 1 AND 5
    UNION ALL
    SELECT step + 1, review_id, category, user_id, parent_asin, rating
    FROM (SELECT *, if(step % 2 = 0, user_id, parent_asin) AS id FROM remaining WHERE step < 20)
    QUALIFY count(id) OVER (PARTITION BY id) >= 5
)
SELECT review_id, user_id, parent_asin, rating FROM remaining WHERE step = 20
