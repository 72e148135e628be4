-- Status and density of each selected core category.
WITH typed AS (
    SELECT
        category, user_id, parent_asin, rating,
        CASE WHEN regexp_full_match(timestamp, ' *[+-]?\d+ *') THEN try_cast(timestamp AS BIGINT) END AS timestamp
    FROM core_interactions JOIN category_config USING (category)
    WHERE core_selected AND split IN ('train', 'valid', 'test')
), figures AS (
    SELECT category, count(*) AS n, count(DISTINCT user_id) AS users, count(DISTINCT parent_asin) AS items
    FROM typed
    GROUP BY category
    HAVING count(timestamp) = count(*)
)
SELECT
    category,
    CASE WHEN n > 0 THEN 'ok' WHEN category IN (SELECT category FROM typed) THEN 'bad_timestamp' ELSE 'missing' END AS status,
    n AS total_interactions,
    users AS unique_users,
    items AS unique_items,
    1 - n / nullif(users * items, 0) AS sparsity,
    n / nullif(users, 0) AS avg_user_interactions,
    n / nullif(items, 0) AS avg_item_interactions
FROM category_config LEFT JOIN figures USING (category)
WHERE core_selected
