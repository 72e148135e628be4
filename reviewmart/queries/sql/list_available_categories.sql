-- The categories that have a review file in the export.
WITH offered AS (
    SELECT DISTINCT regexp_extract(file_name, '(?s)^raw_review_(.+)\.jsonl$', 1) AS category FROM source_lines
)
SELECT
    category,
    row_number() OVER (ORDER BY category)::INT AS position,
    category IN (SELECT category FROM category_config) AS configured
FROM offered
WHERE category <> ''
