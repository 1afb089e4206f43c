-- Product rows after the logged t_product changes applied in seq order:
-- index replaces, update merges the changed columns into a present row,
-- delete removes; a key change is a delete and an index.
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
    SELECT *, (op = 'update' AND NOT (CASE WHEN (json_extract(b, key_path)) IS NULL OR (json_extract(a, key_path)) IS NULL THEN (json_extract(b, key_path)) IS NULL AND (json_extract(a, key_path)) IS NULL WHEN CAST(json_extract(b, key_path) AS VARCHAR) = CAST(json_extract(a, key_path) AS VARCHAR) THEN true ELSE coalesce(json_type(json_extract(b, key_path)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(json_extract(a, key_path)) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(b, key_path) AS DOUBLE) = TRY_CAST(json_extract(a, key_path) AS DOUBLE), false) END)) AS key_change FROM usable WHERE tbl = 't_product'
), changed AS (
    SELECT seq, list(k ORDER BY k) AS changed
    FROM (SELECT seq, a, b, unnest(list_distinct(list_concat(json_keys(b), json_keys(a)))) AS k
          FROM k WHERE op = 'update' AND NOT key_change)
    WHERE NOT (CASE WHEN (json_extract(b, '$."' || k || '"')) IS NULL OR (json_extract(a, '$."' || k || '"')) IS NULL THEN (json_extract(b, '$."' || k || '"')) IS NULL AND (json_extract(a, '$."' || k || '"')) IS NULL WHEN CAST(json_extract(b, '$."' || k || '"') AS VARCHAR) = CAST(json_extract(a, '$."' || k || '"') AS VARCHAR) THEN true ELSE coalesce(json_type(json_extract(b, '$."' || k || '"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(json_extract(a, '$."' || k || '"')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract(b, '$."' || k || '"') AS DOUBLE) = TRY_CAST(json_extract(a, '$."' || k || '"') AS DOUBLE), false) END)
    GROUP BY seq
), typed AS (
    SELECT k.seq, k.op, k.key_change, k.before_key, k.after_key, coalesce(c.changed, []) AS changed,
           json_extract_string(a, '$.pro_sno') AS pro_sno,
           json_extract_string(a, '$.pro_name') AS pro_name,
           CASE WHEN json_type(a, '$.maf_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(a, '$.maf_id') AS BIGINT) END AS maf_id,
           CASE WHEN json_type(a, '$.cate_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(a, '$.cate_id') AS BIGINT) END AS cate_id,
           CASE WHEN json_type(a, '$.status') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(a, '$.status') AS BIGINT) END AS status,
           CASE WHEN json_type(a, '$.last_update_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(a, '$.last_update_time') AS BIGINT) END AS last_update_time
    FROM k LEFT JOIN changed c ON c.seq = k.seq
), actions AS (
    SELECT id AS key, -1000000000000000 AS pos, 'index' AS action, CAST(NULL AS VARCHAR[]) AS changed,
           pro_sno, pro_name, maf_id, cate_id, status, last_update_time
    FROM products
    UNION ALL
    SELECT CAST(after_key AS BIGINT), seq * 2, 'index', NULL, pro_sno, pro_name, maf_id, cate_id, status, last_update_time
    FROM typed WHERE op = 'insert'
    UNION ALL
    SELECT CAST(before_key AS BIGINT), seq * 2, 'delete', NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM typed WHERE op = 'delete' OR key_change
    UNION ALL
    SELECT CAST(after_key AS BIGINT), seq * 2 + 1, 'index', NULL, pro_sno, pro_name, maf_id, cate_id, status, last_update_time
    FROM typed WHERE key_change
    UNION ALL
    SELECT CAST(after_key AS BIGINT), seq * 2, 'update', changed, pro_sno, pro_name, maf_id, cate_id, status, last_update_time
    FROM typed WHERE op = 'update' AND NOT key_change
), folded AS (
    SELECT key AS id,
       arg_max(action, pos) FILTER (WHERE action <> 'update') AS last_reset,
       arg_max_null(pro_sno, pos) FILTER (WHERE action = 'index' OR list_contains(changed, 'pro_sno')) AS pro_sno,
       arg_max_null(pro_name, pos) FILTER (WHERE action = 'index' OR list_contains(changed, 'pro_name')) AS pro_name,
       arg_max_null(maf_id, pos) FILTER (WHERE action = 'index' OR list_contains(changed, 'maf_id')) AS maf_id,
       arg_max_null(cate_id, pos) FILTER (WHERE action = 'index' OR list_contains(changed, 'cate_id')) AS cate_id,
       arg_max_null(status, pos) FILTER (WHERE action = 'index' OR list_contains(changed, 'status')) AS status,
       arg_max_null(last_update_time, pos) FILTER (WHERE action = 'index' OR list_contains(changed, 'last_update_time')) AS last_update_time
    FROM actions
    GROUP BY key
)
SELECT id, pro_sno, pro_name, maf_id, cate_id, status, last_update_time
FROM folded
WHERE last_reset = 'index'
