-- Ids per interaction count, and the ids and rows at or above it.
WITH sides AS (
    SELECT 'user' AS side, user_id AS id FROM reviews WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'item', parent_asin FROM reviews WHERE parent_asin IS NOT NULL
), per_id AS (
    SELECT side, count(*) AS interactions FROM sides GROUP BY side, id
)
SELECT
    side,
    interactions,
    count(*) AS ids,
    (sum(count(*)) OVER downwards)::BIGINT AS ids_at_least,
    (sum(sum(interactions)) OVER downwards)::BIGINT AS rows_at_least
FROM per_id
GROUP BY side, interactions
WINDOW downwards AS (PARTITION BY side ORDER BY interactions DESC)
