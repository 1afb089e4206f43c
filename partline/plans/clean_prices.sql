-- Cleaned price rows: an id and a SKU above 0 required, defaults filled,
-- impossible prices (NaN, infinite, null, below 1e-7 in magnitude) zeroed,
-- each tier on its own; build instant 2024-07-01 00:00 UTC.
SELECT
       mysql_id,
       coalesce(pro_sell_id, 0) AS pro_sell_id,
       sku,
       coalesce(price_type, 1) AS price_type,
       coalesce(currency_id, 2) AS currency_id,
       coalesce(number1, 0) AS number1,
       CAST(CASE WHEN price1 IS NULL OR isnan(price1) OR isinf(price1) OR abs(price1) < 1e-7 THEN 0 ELSE round(price1, 6) END AS DECIMAL(15,6)) AS price1,
       coalesce(number2, 0) AS number2,
       CAST(CASE WHEN price2 IS NULL OR isnan(price2) OR isinf(price2) OR abs(price2) < 1e-7 THEN 0 ELSE round(price2, 6) END AS DECIMAL(15,6)) AS price2,
       coalesce(number3, 0) AS number3,
       CAST(CASE WHEN price3 IS NULL OR isnan(price3) OR isinf(price3) OR abs(price3) < 1e-7 THEN 0 ELSE round(price3, 6) END AS DECIMAL(15,6)) AS price3,
       coalesce(number4, 0) AS number4,
       CAST(CASE WHEN price4 IS NULL OR isnan(price4) OR isinf(price4) OR abs(price4) < 1e-7 THEN 0 ELSE round(price4, 6) END AS DECIMAL(15,6)) AS price4,
       coalesce(number5, 0) AS number5,
       CAST(CASE WHEN price5 IS NULL OR isnan(price5) OR isinf(price5) OR abs(price5) < 1e-7 THEN 0 ELSE round(price5, 6) END AS DECIMAL(15,6)) AS price5,
       coalesce(number6, 0) AS number6,
       CAST(CASE WHEN price6 IS NULL OR isnan(price6) OR isinf(price6) OR abs(price6) < 1e-7 THEN 0 ELSE round(price6, 6) END AS DECIMAL(15,6)) AS price6,
       coalesce(number7, 0) AS number7,
       CAST(CASE WHEN price7 IS NULL OR isnan(price7) OR isinf(price7) OR abs(price7) < 1e-7 THEN 0 ELSE round(price7, 6) END AS DECIMAL(15,6)) AS price7,
       coalesce(number8, 0) AS number8,
       CAST(CASE WHEN price8 IS NULL OR isnan(price8) OR isinf(price8) OR abs(price8) < 1e-7 THEN 0 ELSE round(price8, 6) END AS DECIMAL(15,6)) AS price8,
       coalesce(number9, 0) AS number9,
       CAST(CASE WHEN price9 IS NULL OR isnan(price9) OR isinf(price9) OR abs(price9) < 1e-7 THEN 0 ELSE round(price9, 6) END AS DECIMAL(15,6)) AS price9,
       coalesce(number10, 0) AS number10,
       CAST(CASE WHEN price10 IS NULL OR isnan(price10) OR isinf(price10) OR abs(price10) < 1e-7 THEN 0 ELSE round(price10, 6) END AS DECIMAL(15,6)) AS price10,
       coalesce(status, 0) AS status,
       coalesce(last_update_time, 1719792000) AS last_update_time,
       coalesce(op_admin_id, 0) AS op_admin_id
FROM price_rows
WHERE mysql_id IS NOT NULL AND sku > 0
