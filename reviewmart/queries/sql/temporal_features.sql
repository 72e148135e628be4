-- UTC calendar features and the days since the earliest review.
WITH dated AS (
    SELECT
        review_id,
        if(timestamp BETWEEN -9223372036 AND 9223372036, timestamp, NULL) AS seconds,
        make_timestamp(seconds * 1000000) AS utc
    FROM reviews
)
SELECT
    review_id,
    timezone('UTC', utc) AS datetime,
    year(utc)::INT AS year,
    month(utc)::INT AS month,
    (isodow(utc) - 1)::INT AS day_of_week,
    hour(utc)::INT AS hour,
    if(isodow(utc) >= 6, 1, 0) AS is_weekend,
    (seconds - min(seconds) OVER ()) // 86400 AS days_since_start
FROM dated
