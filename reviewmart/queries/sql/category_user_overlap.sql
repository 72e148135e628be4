-- The users that each two categories have in common.
WITH members AS (
    SELECT category, user_id, count(*) OVER (PARTITION BY category) AS users
    FROM reviews
    WHERE user_id IS NOT NULL
    GROUP BY category, user_id
)
SELECT
    a.category AS category_a,
    b.category AS category_b,
    a.users AS users_a,
    b.users AS users_b,
    count(*) AS shared_users,
    a.users + b.users - count(*) AS combined_users
FROM members AS a JOIN members AS b ON a.user_id = b.user_id AND a.category < b.category
GROUP BY a.category, b.category, a.users, b.users
