-- One row that describes the combined interaction table.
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
), sides AS (
    SELECT 'user' AS side, user_id AS id FROM combined WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'item', parent_asin FROM combined WHERE parent_asin IS NOT NULL
), activity AS (
    SELECT if(side = 'user', count(*), NULL) AS per_user, if(side = 'item', count(*), NULL) AS per_item
    FROM sides
    GROUP BY side, id
), categories AS (
    SELECT category, count(*) AS n FROM combined GROUP BY category
), ratings AS (
    SELECT rating, count(*) AS n FROM combined WHERE rating IS NOT NULL GROUP BY rating
)
SELECT
    (SELECT count(*) FROM combined) AS total_interactions,
    count(per_user) AS unique_users,
    count(per_item) AS unique_items,
    (SELECT coalesce(list(categories ORDER BY category), []) FROM categories) AS interactions_per_category,
    (SELECT coalesce(list(ratings ORDER BY rating), []) FROM ratings) AS rating_distribution,
    (SELECT avg(rating) FROM combined) AS avg_rating,
    1 - (SELECT count(*) FROM combined) / nullif(count(per_user) * count(per_item), 0) AS sparsity,
    avg(per_user) AS user_avg, min(per_user) AS user_min, max(per_user) AS user_max, stddev_samp(per_user) AS user_std,
    avg(per_item) AS item_avg, min(per_item) AS item_min, max(per_item) AS item_max, stddev_samp(per_item) AS item_std
FROM activity
