-- Core ratings and timestamps as finite decimal numbers, else null.
SELECT
    category, split, user_id, parent_asin,
    CASE WHEN regexp_full_match(rating, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(rating AS DOUBLE)) THEN try_cast(rating AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(timestamp, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(timestamp AS DOUBLE)) THEN try_cast(timestamp AS DOUBLE) END AS timestamp
FROM core_interactions
