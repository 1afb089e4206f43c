-- Every valid price message with an integer SKU as a history row: arrival
-- time and day, the Data fields and the populated tiers; redeliveries kept.
WITH messages AS (
    SELECT msg_id, received_at,
           CASE WHEN json_valid(t) THEN t END AS body
    FROM (SELECT msg_id, received_at,
                 regexp_replace(body, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
          FROM price_messages)
), prices AS (
    SELECT * FROM messages
    WHERE json_type(body) = 'OBJECT'
      AND json_type(body, '$.cmd') = 'VARCHAR' AND json_extract_string(body, '$.cmd') = 'c_price'
      AND json_type(body, '$.Data') = 'OBJECT'
), history AS (
    SELECT msg_id, received_at AS timeline, CAST(received_at AS DATE) AS day,
           CASE WHEN json_type(body, '$.Data.MysqlID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.MysqlID') AS BIGINT) END AS mysql_id,
           CASE WHEN json_type(body, '$.Data.ProSellID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.ProSellID') AS BIGINT) END AS pro_sell_id,
           CAST(json_extract(body, '$.Data.Sku') AS BIGINT) AS sku,
           CASE WHEN json_type(body, '$.Data.PriceType') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.PriceType') AS BIGINT) END AS price_type,
           CASE WHEN json_type(body, '$.Data.CurrencyID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.CurrencyID') AS BIGINT) END AS currency_id,
           CASE WHEN json_type(body, '$.Data.Status') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.Status') AS BIGINT) END AS status,
           CASE WHEN json_type(body, '$.Data.LastUpTime') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.LastUpTime') AS BIGINT) END AS last_update_time,
           list_filter([
                {'tier': 1, 'qty': CASE WHEN json_type(body, '$.Data.Number1') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.Number1') AS BIGINT) END, 'price': CAST(round(TRY_CAST(json_extract(body, '$.Data.Price1') AS DECIMAL(38,12)), 6) AS DECIMAL(15,6))},
                {'tier': 2, 'qty': CASE WHEN json_type(body, '$.Data.Number2') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.Number2') AS BIGINT) END, 'price': CAST(round(TRY_CAST(json_extract(body, '$.Data.Price2') AS DECIMAL(38,12)), 6) AS DECIMAL(15,6))},
                {'tier': 3, 'qty': CASE WHEN json_type(body, '$.Data.Number3') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.Number3') AS BIGINT) END, 'price': CAST(round(TRY_CAST(json_extract(body, '$.Data.Price3') AS DECIMAL(38,12)), 6) AS DECIMAL(15,6))},
                {'tier': 4, 'qty': CASE WHEN json_type(body, '$.Data.Number4') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.Number4') AS BIGINT) END, 'price': CAST(round(TRY_CAST(json_extract(body, '$.Data.Price4') AS DECIMAL(38,12)), 6) AS DECIMAL(15,6))},
                {'tier': 5, 'qty': CASE WHEN json_type(body, '$.Data.Number5') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.Number5') AS BIGINT) END, 'price': CAST(round(TRY_CAST(json_extract(body, '$.Data.Price5') AS DECIMAL(38,12)), 6) AS DECIMAL(15,6))},
                {'tier': 6, 'qty': CASE WHEN json_type(body, '$.Data.Number6') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.Number6') AS BIGINT) END, 'price': CAST(round(TRY_CAST(json_extract(body, '$.Data.Price6') AS DECIMAL(38,12)), 6) AS DECIMAL(15,6))},
                {'tier': 7, 'qty': CASE WHEN json_type(body, '$.Data.Number7') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.Number7') AS BIGINT) END, 'price': CAST(round(TRY_CAST(json_extract(body, '$.Data.Price7') AS DECIMAL(38,12)), 6) AS DECIMAL(15,6))},
                {'tier': 8, 'qty': CASE WHEN json_type(body, '$.Data.Number8') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.Number8') AS BIGINT) END, 'price': CAST(round(TRY_CAST(json_extract(body, '$.Data.Price8') AS DECIMAL(38,12)), 6) AS DECIMAL(15,6))},
                {'tier': 9, 'qty': CASE WHEN json_type(body, '$.Data.Number9') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.Number9') AS BIGINT) END, 'price': CAST(round(TRY_CAST(json_extract(body, '$.Data.Price9') AS DECIMAL(38,12)), 6) AS DECIMAL(15,6))},
                {'tier': 10, 'qty': CASE WHEN json_type(body, '$.Data.Number10') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, '$.Data.Number10') AS BIGINT) END, 'price': CAST(round(TRY_CAST(json_extract(body, '$.Data.Price10') AS DECIMAL(38,12)), 6) AS DECIMAL(15,6))}
           ], lambda x: x.qty IS NOT NULL AND x.qty <> 0) AS tiers
    FROM prices
    WHERE json_type(body, '$.Data.Sku') IN ('BIGINT', 'UBIGINT')
)
SELECT * FROM history
