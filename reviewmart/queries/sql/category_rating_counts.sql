-- Rows per category and rating, with the size of the category.
WITH categories AS (
    SELECT category, count(*) AS num_reviews, row_number() OVER (ORDER BY category) <= 6 AS in_panel
    FROM reviews
    GROUP BY category
)
SELECT category, rating, count(*) AS n, num_reviews, in_panel
FROM reviews JOIN categories USING (category)
WHERE NOT isnan(rating)
GROUP BY ALL
