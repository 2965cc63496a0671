SELECT user_id AS src, product_id AS dst, action_type AS action
FROM interactions WHERE user_id IS NOT NULL AND product_id IS NOT NULL
