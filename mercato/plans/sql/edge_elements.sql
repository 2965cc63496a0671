SELECT src AS source, dst AS target, action FROM (SELECT user_id AS src, product_id AS dst, action_type AS action FROM interactions
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  UNION SELECT seller_id, product_id, 'PROPOSE' FROM interactions
    WHERE seller_id IS NOT NULL AND product_id IS NOT NULL)
