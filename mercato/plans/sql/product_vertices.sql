SELECT DISTINCT product_id AS id, product_id AS label, 'product' AS type
FROM interactions WHERE product_id IS NOT NULL
