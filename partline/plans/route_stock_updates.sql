-- Each stock patch sent to the first target, in route order, holding its SKU.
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
),
docs AS (
    SELECT 'house' AS target, CAST(s.sku AS VARCHAR) AS doc_id, o.id AS pid
    FROM offers o
    JOIN makers m ON o.maf_id = m.maf_id
    JOIN skus s ON o.id = s.pro_sell_id
    JOIN products pr ON o.pro_id = pr.id
    WHERE o.pro_sup_sno IS NOT NULL AND trim(o.pro_sup_sno) <> ''
      AND o.bus_type IN (101, 102, 103) AND o.status = 1
    UNION ALL
    SELECT 'sup' || lpad(CAST(o.supplier_id AS VARCHAR), 2, '0'), CAST(s.sku AS VARCHAR), o.id
    FROM offers o
    JOIN makers m ON o.maf_id = m.maf_id
    JOIN skus s ON o.id = s.pro_sell_id
    WHERE o.pro_sup_sno IS NOT NULL AND trim(o.pro_sup_sno) <> ''
      AND o.bus_type = 2 AND o.status = 1
      AND o.supplier_id IN (1, 2, 3, 4, 7, 10, 11, 13, 14, 20, 22, 23, 26, 27, 33, 34)
), ordered AS (
    SELECT d.*, o.prio
    FROM docs d
    JOIN (SELECT * FROM (VALUES ('house', 0), ('sup01', 1), ('sup02', 2), ('sup03', 3), ('sup04', 4),
                                ('sup07', 5), ('sup10', 6), ('sup11', 7), ('sup13', 8), ('sup14', 9),
                                ('sup22', 10), ('sup26', 11), ('sup34', 12), ('sup27', 13), ('sup33', 14))
          AS t(target, prio)) o ON o.target = d.target
), first AS (
    SELECT doc_id, arg_min(target, prio) AS target FROM ordered GROUP BY doc_id
)
SELECT s.seq, f.target, s.doc_id, s.stock
FROM stock s JOIN first f ON f.doc_id = s.doc_id
WHERE s.stock IS NOT NULL AND length(s.doc_id) >= 14
