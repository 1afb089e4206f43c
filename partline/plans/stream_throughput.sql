-- Messages per one-minute window of arrival, all rows counted.
SELECT date_trunc('minute', received_at) AS window_start,
       count(*) AS n,
       count(*) FILTER (WHERE topic = 'stock_sync') AS n_stock,
       count(*) FILTER (WHERE topic = 'price_sync') AS n_price
FROM price_messages
GROUP BY 1
