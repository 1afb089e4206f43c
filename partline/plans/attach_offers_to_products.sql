-- Offers nested on their products, sorted by offer id.
SELECT p.id AS pro_id,
       count(*) AS n_offers,
       list({'id': o.id, 'supplier_id': o.supplier_id, 'status': o.status} ORDER BY o.id) AS offers
FROM products p
JOIN offers o ON o.pro_id = p.id
GROUP BY p.id
