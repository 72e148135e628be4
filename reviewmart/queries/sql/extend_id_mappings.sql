-- The ids of the reviews, followed by those that only the feed has.
WITH both_tables AS (
    SELECT user_id, parent_asin, false AS in_feed FROM reviews
    UNION ALL
    SELECT user_id, parent_asin, true FROM review_feed
), sides AS (
    SELECT 'user' AS side, user_id AS id, in_feed FROM both_tables WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'item', parent_asin, in_feed FROM both_tables WHERE parent_asin IS NOT NULL
)
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY bool_and(in_feed), id) - 1 AS idx, bool_and(in_feed) AS is_new
FROM sides
GROUP BY side, id
