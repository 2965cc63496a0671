WITH r AS (SELECT * FROM interactions WHERE ts IS NOT NULL),
c AS (SELECT user_id AS id, 'user' AS type, ts FROM r WHERE user_id IS NOT NULL
  UNION ALL SELECT product_id, 'product', ts FROM r WHERE product_id IS NOT NULL
  UNION ALL SELECT seller_id, 'seller', ts FROM r WHERE seller_id IS NOT NULL),
f AS (SELECT id, type, min(ts) AS first_ts FROM c GROUP BY id, type)
SELECT CAST(first_ts AT TIME ZONE 'UTC' AS DATE) AS day, type, count(*)::BIGINT AS new_vertices FROM f GROUP BY ALL
