-- Each review with its split, and rating statistics of the train rows alone.
WITH dated AS (
    SELECT *, timezone('UTC', make_timestamp(seconds * 1000000)) AS datetime
    FROM (SELECT *, if(timestamp BETWEEN -9223372036 AND 9223372036, timestamp, NULL) AS seconds FROM reviews)
), placed AS (
    SELECT *, row_number() OVER (ORDER BY datetime NULLS LAST, review_id) AS place, count(*) OVER () AS total
    FROM dated
), labelled AS (
    SELECT *, CASE WHEN place * 10 <= total * 8 THEN 'train' WHEN place * 10 <= total * 9 THEN 'val' ELSE 'test' END AS split
    FROM placed
), train AS (
    SELECT user_id, parent_asin, if(isnan(rating), NULL, rating) AS rating FROM labelled WHERE split = 'train'
), sides AS (
    SELECT 'user' AS side, user_id AS id, rating FROM train WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'item', parent_asin, rating FROM train WHERE parent_asin IS NOT NULL
), figures AS (
    SELECT side, id, count(rating) AS n, round_even(avg(rating), 3) AS mean FROM sides GROUP BY side, id
)
SELECT
    review_id, split,
    coalesce(users.n, 0) AS user_rating_count, users.mean AS user_rating_mean,
    coalesce(items.n, 0) AS item_rating_count, items.mean AS item_rating_mean
FROM labelled
LEFT JOIN figures AS users ON users.side = 'user' AND users.id = user_id
LEFT JOIN figures AS items ON items.side = 'item' AND items.id = parent_asin
