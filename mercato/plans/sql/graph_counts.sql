SELECT (SELECT count(*) FROM (SELECT user_id AS id, 'user' AS type FROM interactions WHERE user_id IS NOT NULL
  UNION SELECT product_id, 'product' FROM interactions WHERE product_id IS NOT NULL
  UNION SELECT seller_id, 'seller' FROM interactions WHERE seller_id IS NOT NULL))::BIGINT AS vertex_count, (SELECT count(*) FROM (SELECT user_id AS src, product_id AS dst, action_type AS action FROM interactions
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  UNION SELECT seller_id, product_id, 'PROPOSE' FROM interactions
    WHERE seller_id IS NOT NULL AND product_id IS NOT NULL))::BIGINT AS edge_count
