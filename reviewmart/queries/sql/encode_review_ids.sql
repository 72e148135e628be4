-- Each review with the dense codes of its user and item.
SELECT
    review_id,
    CASE WHEN user_id IS NOT NULL THEN dense_rank() OVER (ORDER BY user_id NULLS LAST) - 1 END AS user_id_encoded,
    CASE WHEN parent_asin IS NOT NULL THEN dense_rank() OVER (ORDER BY parent_asin NULLS LAST) - 1 END AS item_id_encoded
FROM reviews
