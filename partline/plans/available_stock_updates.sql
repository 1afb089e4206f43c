-- Sellable stock (stock + virtual - frozen, from the after image) of every
-- stock-row update that keeps its SKU; rows missing a component are left out.
WITH changes AS (
    SELECT seq, tbl, op,
           CASE WHEN json_valid(before) AND json_type(before) = 'OBJECT' THEN before END AS b,
           CASE WHEN json_valid(after) AND json_type(after) = 'OBJECT' THEN after END AS a
    FROM (SELECT DISTINCT seq, tbl, op, before, after FROM row_changes)
    WHERE tbl IN ('t_product', 't_pro_sell', 't_stock')
), keyed AS (
    SELECT *, CASE WHEN tbl = 't_stock' THEN '$.sku' ELSE '$.id' END AS key_path
    FROM changes
), usable AS (
    SELECT *, json_extract(b, key_path) AS bk, json_extract(a, key_path) AS ak
    FROM keyed
    WHERE op IN ('insert', 'update', 'delete')
      AND (op = 'insert' OR (b IS NOT NULL AND json_type(b, key_path) IS NOT NULL AND json_type(b, key_path) <> 'NULL'))
      AND (op = 'delete' OR (a IS NOT NULL AND json_type(a, key_path) IS NOT NULL AND json_type(a, key_path) <> 'NULL'))
),
stock AS (
    SELECT seq,
           CAST(CAST(ak AS DECIMAL(38,0)) AS VARCHAR) AS doc_id,
           CASE WHEN json_type(a, '$.stock_num') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(a, '$.stock_num') AS BIGINT) END + CASE WHEN json_type(a, '$.virtual_num') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(a, '$.virtual_num') AS BIGINT) END - CASE WHEN json_type(a, '$.frozen_num') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(a, '$.frozen_num') AS BIGINT) END AS stock
    FROM usable
    WHERE tbl = 't_stock' AND op = 'update' AND ((bk) IS NOT NULL AND (ak) IS NOT NULL AND (CAST(bk AS VARCHAR) = CAST(ak AS VARCHAR) OR (json_type(bk) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(ak) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(bk AS DOUBLE) = CAST(ak AS DOUBLE))))
)
SELECT seq, doc_id, stock FROM stock WHERE stock IS NOT NULL
