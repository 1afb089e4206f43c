-- For every SKU named in a stock message, whether the house documents hold
-- it, with the document's status and stock.
WITH b AS (
    SELECT regexp_replace(body,
               '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g') AS body
    FROM price_messages
), keys AS (
    SELECT DISTINCT CAST(json_extract(body, '$.Data.Sku') AS BIGINT) AS sku
    FROM b
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.cmd') = 'VARCHAR' AND json_extract_string(body, '$.cmd') = 'c_stock'
      AND json_type(body, '$.Data') = 'OBJECT'
      AND json_type(body, '$.Data.Sku') IN ('BIGINT', 'UBIGINT')
      AND CAST(json_extract(body, '$.Data.Sku') AS BIGINT) > 0
), d AS (
    SELECT CAST(s.sku AS VARCHAR) AS doc_id, o.status, o.pro_num
    FROM offers o
    JOIN makers m ON o.maf_id = m.maf_id
    JOIN skus s ON o.id = s.pro_sell_id
    JOIN products pr ON o.pro_id = pr.id
    WHERE o.pro_sup_sno IS NOT NULL AND trim(o.pro_sup_sno) <> ''
      AND o.bus_type IN (101, 102, 103) AND o.status = 1
)
SELECT CAST(keys.sku AS VARCHAR) AS doc_id, d.doc_id IS NOT NULL AS found, d.status, d.pro_num
FROM keys LEFT JOIN d ON d.doc_id = CAST(keys.sku AS VARCHAR)
