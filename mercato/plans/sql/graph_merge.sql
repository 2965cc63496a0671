SELECT 'vertex' AS kind, id, label, type, NULL::VARCHAR AS src, NULL::VARCHAR AS dst, NULL::VARCHAR AS action FROM (
  SELECT id, label, type FROM prior_vertices WHERE id IS NOT NULL
  UNION SELECT user_id, user_id, 'user' FROM interactions WHERE user_id IS NOT NULL
  UNION SELECT product_id, product_id, 'product' FROM interactions WHERE product_id IS NOT NULL
  UNION SELECT seller_id, seller_id, 'seller' FROM interactions WHERE seller_id IS NOT NULL)
UNION ALL
SELECT 'edge', NULL, NULL, NULL, src, dst, action FROM (
  SELECT src, dst, action FROM prior_edges WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION SELECT user_id, product_id, action_type FROM interactions WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  UNION SELECT seller_id, product_id, 'PROPOSE' FROM interactions WHERE seller_id IS NOT NULL AND product_id IS NOT NULL)
