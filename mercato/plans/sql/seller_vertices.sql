SELECT DISTINCT seller_id AS id, seller_id AS label, 'seller' AS type
FROM interactions WHERE seller_id IS NOT NULL
