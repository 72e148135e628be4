-- The first review of each pair, if it has both ids and a rating.
SELECT * REPLACE (coalesce(title, '') AS title, coalesce(text, '') AS text)
FROM reviews
WHERE review_id IN (SELECT min(review_id) FROM reviews GROUP BY user_id, parent_asin)
    AND user_id IS NOT NULL AND parent_asin IS NOT NULL AND NOT isnan(rating)
