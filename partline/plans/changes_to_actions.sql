-- Keyed index, update and delete actions of every usable change; a
-- key-changing update is a delete (sub_seq 0) and an index (sub_seq 1).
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
), k AS (
    SELECT *, (op = 'update' AND NOT (CASE WHEN (json_extract(b, key_path)) IS NULL OR (json_extract(a, key_path)) IS NULL THEN (json_extract(b, key_path)) IS NULL AND (json_extract(a, key_path)) IS NULL WHEN CAST(json_extract(b, key_path) AS VARCHAR) = CAST(json_extract(a, key_path) AS VARCHAR) THEN true ELSE coalesce(json_type(json_extract(b, key_path)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(json_extract(a, key_path)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(b, key_path) AS DOUBLE) = TRY_CAST(json_extract(a, key_path) AS DOUBLE), false) END)) AS key_change FROM usable
), diffs AS (
    SELECT seq, k, json_extract(a, '$."' || k || '"') AS v
    FROM (SELECT seq, a, b, unnest(list_distinct(list_concat(json_keys(b), json_keys(a)))) AS k
          FROM k WHERE op = 'update' AND NOT key_change)
    WHERE NOT (CASE WHEN (json_extract(b, '$."' || k || '"')) IS NULL OR (json_extract(a, '$."' || k || '"')) IS NULL THEN (json_extract(b, '$."' || k || '"')) IS NULL AND (json_extract(a, '$."' || k || '"')) IS NULL WHEN CAST(json_extract(b, '$."' || k || '"') AS VARCHAR) = CAST(json_extract(a, '$."' || k || '"') AS VARCHAR) THEN true ELSE coalesce(json_type(json_extract(b, '$."' || k || '"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(json_extract(a, '$."' || k || '"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(b, '$."' || k || '"') AS DOUBLE) = TRY_CAST(json_extract(a, '$."' || k || '"') AS DOUBLE), false) END)
), patches AS (
    SELECT seq, CAST(json_group_object(k, v) AS VARCHAR) AS doc, list(k ORDER BY k) AS changed
    FROM diffs GROUP BY seq
)
SELECT seq, 0 AS sub_seq, 'index' AS action, tbl AS target, after_key AS doc_id, after AS doc,
       CAST(NULL AS VARCHAR[]) AS changed
FROM k WHERE op = 'insert'
UNION ALL
SELECT seq, 0, 'delete', tbl, before_key, NULL, NULL FROM k WHERE op = 'delete' OR key_change
UNION ALL
SELECT seq, 1, 'index', tbl, after_key, after, NULL FROM k WHERE key_change
UNION ALL
SELECT k.seq, 0, 'update', k.tbl, k.after_key, coalesce(p.doc, '{}'),
       coalesce(p.changed, CAST([] AS VARCHAR[]))
FROM k LEFT JOIN patches p ON p.seq = k.seq
WHERE k.op = 'update' AND NOT k.key_change
