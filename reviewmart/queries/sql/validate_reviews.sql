-- Quality counts and findings per category.
WITH counts AS (
    SELECT
        category,
        count(*) AS total_rows,
        count(*) FILTER (if(isnan(rating), NULL, rating) NOT BETWEEN 1 AND 5) AS invalid_ratings,
        count(*) FILTER (text IS NULL OR regexp_full_match(text, '[\s\v\p{Z}\x1c-\x1f\x85]*')) AS empty_texts,
        count(*) - count(DISTINCT [user_id, parent_asin]) AS duplicate_rows
    FROM reviews
    GROUP BY category
)
SELECT
    *,
    if(invalid_ratings > 0, ['invalid_ratings'], [])
        || if(empty_texts * 10 > total_rows, ['empty_texts'], [])
        || if(duplicate_rows > 0, ['duplicates'], []) AS issues,
    len(issues) = 0 AS is_valid
FROM counts
