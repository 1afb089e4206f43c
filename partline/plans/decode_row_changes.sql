-- Distinct, well-formed changes of the ruled tables with their row key
-- (after image, or before image for deletes).
WITH changes AS (
    SELECT seq, ts, tbl, op, before, after,
           CASE WHEN json_valid(before) AND json_type(before) = 'OBJECT' THEN before END AS b,
           CASE WHEN json_valid(after) AND json_type(after) = 'OBJECT' THEN after END AS a,
           CASE WHEN tbl = 't_stock' THEN '$.sku' ELSE '$.id' END AS key_path
    FROM (SELECT DISTINCT seq, ts, tbl, op, before, after FROM row_changes)
    WHERE tbl IN ('t_product', 't_pro_sell', 't_stock')
), keyed AS (
    SELECT *,
           CAST(TRY_CAST(json_extract_string(b, key_path) AS DECIMAL(38,0)) AS VARCHAR) AS before_key,
           CAST(TRY_CAST(json_extract_string(a, key_path) AS DECIMAL(38,0)) AS VARCHAR) AS after_key
    FROM changes
), usable AS (
    SELECT *, CASE WHEN op = 'delete' THEN before_key ELSE after_key END AS row_key
    FROM keyed
    WHERE op IN ('insert', 'update', 'delete')
      AND (op = 'insert' OR (b IS NOT NULL AND before_key IS NOT NULL))
      AND (op = 'delete' OR (a IS NOT NULL AND after_key IS NOT NULL))
)
SELECT seq, ts, tbl, op, row_key, before, after FROM usable
