WITH r AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM interactions WHERE ts IS NOT NULL),
v AS (SELECT day, user_id AS id, 'user' AS type FROM r WHERE user_id IS NOT NULL
  UNION SELECT day, product_id, 'product' FROM r WHERE product_id IS NOT NULL
  UNION SELECT day, seller_id, 'seller' FROM r WHERE seller_id IS NOT NULL),
e AS (SELECT day, user_id AS src, product_id AS dst, action_type AS action FROM r
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  UNION SELECT day, seller_id, product_id, 'PROPOSE' FROM r
    WHERE seller_id IS NOT NULL AND product_id IS NOT NULL),
d AS (SELECT day, id, count(*)::BIGINT AS degree FROM (SELECT day, src AS id FROM e UNION ALL SELECT day, dst FROM e) GROUP BY day, id)
SELECT v.day, v.id, v.type, coalesce(d.degree, 0)::BIGINT AS degree FROM v LEFT JOIN d USING (day, id)
