-- Size, users, items, ratings and raw text lengths per category.
WITH ratings AS (
    SELECT category, rating, count(*) AS n FROM reviews WHERE NOT isnan(rating) GROUP BY category, rating
)
SELECT
    category,
    count(*) AS num_reviews,
    count(DISTINCT user_id) AS num_unique_users,
    count(DISTINCT parent_asin) AS num_unique_items,
    (
        SELECT coalesce(list({'rating': rating, 'n': n} ORDER BY rating), []) FROM ratings WHERE category = reviews.category
    ) AS rating_distribution,
    avg(if(isnan(rating), NULL, rating)) AS avg_rating,
    avg(length(text)) AS length_mean,
    median(length(text)) AS length_median,
    stddev_samp(length(text)) AS length_std
FROM reviews
GROUP BY category
