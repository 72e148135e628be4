-- Users, items and rows of each split that the train rows do not know.
WITH dated AS (
    SELECT *, timezone('UTC', make_timestamp(seconds * 1000000)) AS datetime
    FROM (SELECT *, if(timestamp BETWEEN -9223372036 AND 9223372036, timestamp, NULL) AS seconds FROM reviews)
), placed AS (
    SELECT *, row_number() OVER (ORDER BY datetime NULLS LAST, review_id) AS place, count(*) OVER () AS total
    FROM dated
), labelled AS (
    SELECT *, CASE WHEN place * 10 <= total * 8 THEN 'train' WHEN place * 10 <= total * 9 THEN 'val' ELSE 'test' END AS split
    FROM placed
), marked AS (
    SELECT
        *,
        user_id IS NOT NULL AND NOT bool_or(split = 'train') OVER (PARTITION BY user_id) AS cold_user,
        parent_asin IS NOT NULL AND NOT bool_or(split = 'train') OVER (PARTITION BY parent_asin) AS cold_item
    FROM labelled
)
SELECT
    split,
    count(*) AS total_rows,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT parent_asin) AS unique_items,
    count(DISTINCT user_id) FILTER (cold_user) AS cold_users,
    count(DISTINCT parent_asin) FILTER (cold_item) AS cold_items,
    count(*) FILTER (cold_user OR cold_item) AS cold_rows,
    count(user_id || parent_asin) FILTER (NOT cold_user AND NOT cold_item) AS warm_rows
FROM marked
GROUP BY split
