-- Every queued message decoded: price and stock fields from Data, or a
-- reject with its reason (unparseable or non-object body or Data: bad_json;
-- any command other than c_price and c_stock: bad_cmd).
WITH b AS (
    SELECT msg_id, received_at, attempts, regexp_replace(body,
               '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g') AS body
    FROM price_messages
), v AS (
    SELECT msg_id, received_at, attempts, CASE WHEN json_valid(body) THEN body END AS body
    FROM b
), p AS (
    SELECT *,
           coalesce(json_type(body) = 'OBJECT', false) AS is_obj,
           CASE WHEN json_type(body, '$.cmd') = 'VARCHAR'
                THEN json_extract_string(body, '$.cmd') END AS cmd,
           coalesce(json_type(body, '$.Data') = 'OBJECT', false) AS data_obj
    FROM v
), r AS (
    SELECT *,
           CASE WHEN NOT is_obj THEN 'bad_json'
                WHEN cmd IS NULL OR cmd NOT IN ('c_price', 'c_stock') THEN 'bad_cmd'
                WHEN NOT data_obj THEN 'bad_json' END AS reason
    FROM p
)
SELECT msg_id, received_at, attempts,
       CASE WHEN reason IS NOT NULL THEN 'reject' WHEN cmd = 'c_price' THEN 'price' ELSE 'stock' END AS kind,
       reason,
       CASE WHEN reason IS NULL AND json_type(body, '$.Data.Sku') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.Data.Sku') AS BIGINT) END AS sku,
       CASE WHEN reason IS NULL AND cmd = 'c_price' AND json_type(body, '$.Data.MysqlID') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.Data.MysqlID') AS BIGINT) END AS mysql_id,
       CASE WHEN reason IS NULL AND cmd = 'c_price' AND json_type(body, '$.Data.PriceType') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.Data.PriceType') AS BIGINT) END AS price_type,
       CASE WHEN reason IS NULL AND cmd = 'c_price' AND json_type(body, '$.Data.CurrencyID') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.Data.CurrencyID') AS BIGINT) END AS currency_id,
       CASE WHEN reason IS NULL AND cmd = 'c_stock' AND json_type(body, '$.Data.Stocknum') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.Data.Stocknum') AS BIGINT) END AS stock_num,
       CASE WHEN reason IS NULL AND json_type(body, '$.Data.LastUpTime') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.Data.LastUpTime') AS BIGINT) END AS last_update_time
FROM r
