-- First write wins per SKU: of the stock messages (each msg_id at its
-- earliest arrival), the earliest to arrive, ties to the smaller msg_id.
WITH f AS (
    SELECT msg_id, min(received_at) AS received_at, arg_min(body, received_at) AS body
    FROM price_messages
    GROUP BY msg_id
), b AS (
    SELECT msg_id, received_at, regexp_replace(body,
               '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g') AS body
    FROM f
), s AS (
    SELECT msg_id, received_at,
           CAST(json_extract(body, '$.Data.Sku') AS BIGINT) AS sku,
           CASE WHEN json_type(body, '$.Data.Stocknum') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(body, '$.Data.Stocknum') AS BIGINT) END AS stock_num,
           CASE WHEN json_type(body, '$.Data.Frozennum') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(body, '$.Data.Frozennum') AS BIGINT) END AS frozen_num,
           CASE WHEN json_type(body, '$.Data.Virtualnum') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(body, '$.Data.Virtualnum') AS BIGINT) END AS virtual_num,
           CASE WHEN json_type(body, '$.Data.LastUpTime') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(body, '$.Data.LastUpTime') AS BIGINT) END AS last_update_time,
           TRY_CAST(json_extract_string(body, '$.Data.LUptime') AS TIMESTAMPTZ) AS luptime
    FROM b
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.cmd') = 'VARCHAR' AND json_extract_string(body, '$.cmd') = 'c_stock'
      AND json_type(body, '$.Data') = 'OBJECT'
      AND json_type(body, '$.Data.Sku') IN ('BIGINT', 'UBIGINT')
      AND CAST(json_extract(body, '$.Data.Sku') AS BIGINT) > 0
), r AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY received_at, msg_id) AS rn
    FROM s
)
SELECT sku, stock_num, frozen_num, virtual_num, last_update_time, luptime, msg_id
FROM r
WHERE rn = 1
