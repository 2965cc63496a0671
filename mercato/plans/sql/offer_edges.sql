SELECT seller_id AS src, product_id AS dst, 'PROPOSE' AS action
FROM interactions WHERE seller_id IS NOT NULL AND product_id IS NOT NULL
