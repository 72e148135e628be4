-- Statistics of each item's valid ratings.
SELECT
    parent_asin,
    count(rating) AS item_rating_count,
    round_even(avg(rating), 3) AS item_rating_mean,
    round_even(stddev_samp(rating), 3) AS item_rating_std,
    round_even(min(rating), 3) AS item_rating_min,
    round_even(max(rating), 3) AS item_rating_max
FROM reviews
WHERE parent_asin IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY parent_asin
