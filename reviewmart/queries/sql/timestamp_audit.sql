-- Each timestamp falls into exactly one class; the classes are counted per category.
WITH classified AS (
    SELECT
        category,
        CASE
            WHEN timestamp IS NULL THEN 'missing'
            WHEN abs(timestamp::HUGEINT) > 9223372036000 THEN 'out_of_range'
            WHEN abs(timestamp::HUGEINT) > 9223372036 THEN 'in_milliseconds'
            WHEN timestamp <= 0 THEN 'not_after_epoch'
            ELSE 'usable'
        END AS class
    FROM reviews
)
SELECT
    category,
    count(*) AS total_rows,
    count(*) FILTER (class = 'usable') AS usable,
    count(*) FILTER (class = 'missing') AS missing,
    count(*) FILTER (class = 'not_after_epoch') AS not_after_epoch,
    count(*) FILTER (class = 'in_milliseconds') AS in_milliseconds,
    count(*) FILTER (class = 'out_of_range') AS out_of_range
FROM classified
GROUP BY category
