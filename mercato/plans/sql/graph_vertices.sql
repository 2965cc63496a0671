SELECT id, id AS label, type FROM (SELECT user_id AS id, 'user' AS type FROM interactions WHERE user_id IS NOT NULL
  UNION SELECT product_id, 'product' FROM interactions WHERE product_id IS NOT NULL
  UNION SELECT seller_id, 'seller' FROM interactions WHERE seller_id IS NOT NULL)
