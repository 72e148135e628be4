-- Each review with every listing of its item, and the code of the shop category.
SELECT
    review_id, parent_asin, main_category, average_rating, rating_number,
    dense_rank() OVER (ORDER BY coalesce(main_category, 'Unknown')) - 1 AS category_encoded
FROM reviews LEFT JOIN item_meta USING (parent_asin)
