-- The position of each distinct id within its side.
WITH sides AS (
    SELECT 'user' AS side, user_id AS id FROM reviews WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'item', parent_asin FROM reviews WHERE parent_asin IS NOT NULL
)
SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id) - 1 AS idx FROM sides GROUP BY side, id
