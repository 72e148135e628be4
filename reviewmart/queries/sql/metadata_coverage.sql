-- Reviews without a listing, and with several, per category.
WITH matched AS (
    SELECT category, parent_asin, (SELECT count(*) FROM item_meta WHERE parent_asin = reviews.parent_asin) AS matches
    FROM reviews
)
SELECT
    category,
    count(*) AS total_reviews,
    count(*) FILTER (matches = 0) AS unmatched_reviews,
    count(*) FILTER (matches > 1) AS multiplied_reviews,
    count(DISTINCT parent_asin) FILTER (matches = 0) AS unmatched_items,
    sum(greatest(matches, 1))::BIGINT AS joined_rows
FROM matched
GROUP BY category
