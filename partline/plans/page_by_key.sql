-- The first 5000 price rows after key 101, in key order, ranked from 1.
SELECT row_number() OVER (ORDER BY mysql_id) AS rank, mysql_id, sku, last_update_time
FROM price_rows
WHERE mysql_id > 101
ORDER BY mysql_id
LIMIT 5000
