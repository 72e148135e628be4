-- Users and items of each core category with fewer than five usable pairs.
WITH pairs AS (
    SELECT DISTINCT category, user_id, parent_asin
    FROM core_interactions
    WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND
        CASE WHEN regexp_full_match(rating, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(rating AS DOUBLE)) THEN try_cast(rating AS DOUBLE) END BETWEEN 1 AND 5
), sides AS (
    SELECT 'user' AS side, user_id AS id, category FROM pairs WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'item', parent_asin, category FROM pairs WHERE parent_asin IS NOT NULL
), sparse AS (
    SELECT category, side FROM sides GROUP BY category, side, id HAVING count(*) < 5
), counts AS (
    SELECT
        category,
        count(*) AS total_rows,
        (SELECT count(*) FROM pairs WHERE category = core.category) AS usable_pairs,
        (SELECT count(*) FROM sparse WHERE category = core.category AND side = 'user') AS users_below,
        (SELECT count(*) FROM sparse WHERE category = core.category AND side = 'item') AS items_below
    FROM core_interactions AS core
    GROUP BY category
)
SELECT *, usable_pairs > 0 AND users_below = 0 AND items_below = 0 AS is_five_core FROM counts
