-- The rows of the selected core categories whose timestamps are all integers.
WITH typed AS (
    SELECT
        category, user_id, parent_asin, rating,
        CASE WHEN regexp_full_match(timestamp, ' *[+-]?\d+ *') THEN try_cast(timestamp AS BIGINT) END AS timestamp
    FROM core_interactions JOIN category_config USING (category)
    WHERE core_selected AND split IN ('train', 'valid', 'test')
)
SELECT * FROM typed WHERE category NOT IN (SELECT category FROM typed WHERE timestamp IS NULL)
