-- An 80/10/10 cut in order of time, undated reviews last.
WITH dated AS (
    SELECT *, timezone('UTC', make_timestamp(seconds * 1000000)) AS datetime
    FROM (SELECT *, if(timestamp BETWEEN -9223372036 AND 9223372036, timestamp, NULL) AS seconds FROM reviews)
), placed AS (
    SELECT *, row_number() OVER (ORDER BY datetime NULLS LAST, review_id) AS place, count(*) OVER () AS total
    FROM dated
), labelled AS (
    SELECT *, CASE WHEN place * 10 <= total * 8 THEN 'train' WHEN place * 10 <= total * 9 THEN 'val' ELSE 'test' END AS split
    FROM placed
)
SELECT review_id, datetime, split FROM labelled
