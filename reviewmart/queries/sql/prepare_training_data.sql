-- Core rows and the reviews of the other categories, with dense user and item indexes.
WITH combined AS (
    SELECT
        category, user_id, parent_asin,
        CASE WHEN regexp_full_match(rating, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(rating AS DOUBLE)) THEN try_cast(rating AS DOUBLE) END AS rating,
        '' AS title, '' AS text,
        CASE WHEN regexp_full_match(timestamp, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(timestamp AS DOUBLE)) THEN try_cast(timestamp AS DOUBLE) END AS timestamp,
        false AS verified_purchase
    FROM core_interactions
    UNION ALL
    SELECT
        category, user_id, parent_asin, if(isnan(rating), NULL, rating), title, text, timestamp,
        coalesce(verified_purchase, false)
    FROM reviews
    WHERE category NOT IN (SELECT category FROM core_interactions)
)
SELECT
    *,
    CASE WHEN user_id IS NOT NULL THEN dense_rank() OVER (ORDER BY user_id NULLS LAST) - 1 END AS user_idx,
    CASE WHEN parent_asin IS NOT NULL THEN dense_rank() OVER (ORDER BY parent_asin NULLS LAST) - 1 END AS item_idx
FROM combined
