-- Rows and share of each rating value.
SELECT
    rating,
    row_number() OVER (ORDER BY rating)::INT AS position,
    count(*) AS n,
    100 * count(*) / (SELECT count(*) FROM reviews) AS percent
FROM reviews
WHERE NOT isnan(rating)
GROUP BY rating
