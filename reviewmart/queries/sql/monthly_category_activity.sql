-- Activity per category and UTC month; undated reviews form a row of their own.
WITH dated AS (
    SELECT *, make_timestamp(if(timestamp BETWEEN -9223372036 AND 9223372036, timestamp, NULL) * 1000000) AS utc
    FROM reviews
)
SELECT
    category,
    year(utc)::INT AS year,
    month(utc)::INT AS month,
    count(*) AS num_reviews,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT parent_asin) AS unique_items,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating,
    avg(if(isodow(utc) >= 6, 1, 0)) AS weekend_share
FROM dated
GROUP BY ALL
