WITH e AS (SELECT user_id AS src, product_id AS dst, action_type AS action FROM interactions
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  UNION SELECT seller_id, product_id, 'PROPOSE' FROM interactions
    WHERE seller_id IS NOT NULL AND product_id IS NOT NULL)
SELECT id, action, count(*)::BIGINT AS edges FROM (SELECT src AS id, action FROM e UNION ALL SELECT dst, action FROM e) GROUP BY id, action
