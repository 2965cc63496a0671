SELECT DISTINCT user_id AS id, user_id AS label, 'user' AS type
FROM interactions WHERE user_id IS NOT NULL
