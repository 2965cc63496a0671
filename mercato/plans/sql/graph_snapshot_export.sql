WITH v AS (SELECT user_id AS id, 'user' AS type FROM interactions WHERE user_id IS NOT NULL
  UNION SELECT product_id, 'product' FROM interactions WHERE product_id IS NOT NULL
  UNION SELECT seller_id, 'seller' FROM interactions WHERE seller_id IS NOT NULL), e AS (SELECT user_id AS src, product_id AS dst, action_type AS action FROM interactions
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  UNION SELECT seller_id, product_id, 'PROPOSE' FROM interactions
    WHERE seller_id IS NOT NULL AND product_id IS NOT NULL), d AS (SELECT id, count(*)::BIGINT AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id),
g AS (SELECT v.id, v.id AS label, v.type, coalesce(d.degree, 0)::BIGINT AS degree FROM v LEFT JOIN d USING (id)), rows AS (
  SELECT 'node' AS kind, id, label || ' (Deg: ' || degree || ')' AS label, (45 + 3 * degree)::BIGINT AS size, type AS classes,
         NULL::VARCHAR AS source, NULL::VARCHAR AS target, NULL::VARCHAR AS action FROM g
  UNION ALL SELECT 'edge', NULL, NULL, NULL, NULL, src, dst, action FROM e)
SELECT *, (SELECT count(*) FROM g)::BIGINT AS vertex_count, (SELECT count(*) FROM e)::BIGINT AS edge_count FROM rows
