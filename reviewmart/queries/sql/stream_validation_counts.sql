-- Quality counts of the distinct messages per category and UTC day of receipt.
WITH counts AS (
    SELECT
        category,
        make_timestamp(epoch_us(received_at))::DATE AS received_date,
        count(*) AS messages,
        count(*) FILTER (if(isnan(rating), NULL, rating) NOT BETWEEN 1 AND 5) AS invalid_ratings,
        count(*) FILTER (text IS NULL OR regexp_full_match(text, '[\s\v\p{Z}\x1c-\x1f\x85]*')) AS empty_texts,
        count(*) - count(DISTINCT [user_id, parent_asin]) AS duplicate_rows
    FROM (SELECT DISTINCT * FROM review_feed)
    GROUP BY ALL
)
SELECT *, invalid_ratings = 0 AND duplicate_rows = 0 AND empty_texts * 10 <= messages AS is_valid FROM counts
