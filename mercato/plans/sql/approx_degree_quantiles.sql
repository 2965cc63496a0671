WITH v AS (SELECT user_id AS id, 'user' AS type FROM interactions WHERE user_id IS NOT NULL
  UNION SELECT product_id, 'product' FROM interactions WHERE product_id IS NOT NULL
  UNION SELECT seller_id, 'seller' FROM interactions WHERE seller_id IS NOT NULL), e AS (SELECT user_id AS src, product_id AS dst, action_type AS action FROM interactions
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  UNION SELECT seller_id, product_id, 'PROPOSE' FROM interactions
    WHERE seller_id IS NOT NULL AND product_id IS NOT NULL), d AS (SELECT id, count(*)::BIGINT AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id),
g AS (SELECT v.id, v.id AS label, v.type, coalesce(d.degree, 0)::BIGINT AS degree FROM v LEFT JOIN d USING (id)), r AS (SELECT type, degree, row_number() OVER (PARTITION BY type ORDER BY degree) AS rn, count(*) OVER (PARTITION BY type) AS n FROM g)
SELECT type, max(n)::BIGINT AS vertices, max(degree)::BIGINT AS max_degree,
  max(degree) FILTER (WHERE rn = ceil(0.5 * n))::BIGINT AS p50,
  max(degree) FILTER (WHERE rn = ceil(0.9 * n))::BIGINT AS p90,
  max(degree) FILTER (WHERE rn = ceil(0.99 * n))::BIGINT AS p99
FROM r GROUP BY type
