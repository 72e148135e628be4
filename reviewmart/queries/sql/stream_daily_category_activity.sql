-- The distinct messages per category and UTC day of writing.
SELECT
    category,
    make_timestamp(timestamp * 1000000)::DATE AS written_date,
    count(*) AS num_reviews,
    count(*) FILTER (epoch_us(received_at) > (timestamp + 86400) * 1000000) AS late_reviews,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
FROM (SELECT DISTINCT * FROM review_feed WHERE timestamp BETWEEN -9223372036 AND 9223372036)
GROUP BY ALL
