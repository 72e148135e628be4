-- Each message with the indexes that the reviews give its ids.
WITH sides AS (
    SELECT 'user' AS side, user_id AS id FROM reviews WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'item', parent_asin FROM reviews WHERE parent_asin IS NOT NULL
), mappings AS (
    SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS idx FROM sides GROUP BY side, id
)
SELECT DISTINCT
    feed_id,
    users.idx AS user_idx,
    items.idx AS item_idx,
    CASE
        WHEN user_id IS NULL OR parent_asin IS NULL THEN 'missing_id'
        WHEN users.idx IS NULL THEN if(items.idx IS NULL, 'new_both', 'new_user')
        ELSE if(items.idx IS NULL, 'new_item', 'known')
    END AS status
FROM review_feed
LEFT JOIN mappings AS users ON users.side = 'user' AND users.id = user_id
LEFT JOIN mappings AS items ON items.side = 'item' AND items.id = parent_asin
