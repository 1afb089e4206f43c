-- Raw price rows reached from active offers through their SKUs.
SELECT r.mysql_id, o.id AS offer_id, r.pro_sell_id, r.sku, r.price_type, r.currency_id, r.number1, r.price1, r.number2, r.price2, r.number3, r.price3, r.number4, r.price4, r.number5, r.price5, r.number6, r.price6, r.number7, r.price7, r.number8, r.price8, r.number9, r.price9, r.number10, r.price10, r.status, r.last_update_time, r.op_admin_id
FROM offers o
JOIN skus s ON o.id = s.pro_sell_id
JOIN price_rows r ON s.sku = r.sku
WHERE o.status = 1
