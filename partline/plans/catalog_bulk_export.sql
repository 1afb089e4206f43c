-- Bulk index lines of the house documents: the action line, then the
-- document without its id (nulls as JSON null).
WITH docs AS (
SELECT CAST(s.sku AS VARCHAR) AS doc_id,
       s.sku,
       o.id AS pid,
       upper(coalesce(o.pro_sno, '')) AS p,
       upper(coalesce(o.pro_sup_sno, '')) AS pro_sup_sno,
       o.pro_id,
       coalesce(o.date_code, '') AS date_code,
       coalesce(o.lead_time_cn, '') AS lead_time_cn,
       coalesce(o.lead_time_hk, '') AS lead_time_hk,
       o.spq,
       coalesce(o.package, '') AS package,
       o.status,
       upper(coalesce(o.pro_name, '')) AS pro_name,
       o.supplier_id,
       upper(coalesce(CASE WHEN o.pro_maf = '' THEN m.maf_name ELSE o.pro_maf END, '')) AS pro_maf,
       o.moq,
       o.currency_id,
       o.base_buy_amounts,
       o.buy_price,
       o.base_price,
       o.pro_num,
       coalesce(o.img_url, '') AS img_url,
       o.bus_type,
       coalesce(o.pro_desc, '') AS pro_desc,
       '1719792000' AS chrono,
       md5(trim(o.pro_sno)) AS pro_sno_md5,
       md5(trim(o.pro_sup_sno)) AS pro_sup_sno_md5,
       md5(trim(CASE WHEN o.pro_maf = '' THEN m.maf_name ELSE o.pro_maf END)) AS pro_maf_md5,
       pr.cate_id
FROM offers o
JOIN makers m ON o.maf_id = m.maf_id
JOIN skus s ON o.id = s.pro_sell_id
JOIN products pr ON o.pro_id = pr.id
WHERE o.pro_sup_sno IS NOT NULL AND trim(o.pro_sup_sno) <> ''
  AND o.bus_type IN (101, 102, 103) AND o.status = 1
)
SELECT doc_id, 1 AS line_no,
       CAST(json_object('index', json_object('_index', 'house', '_type', 'product', '_id', doc_id)) AS VARCHAR) AS line
FROM docs
UNION ALL
SELECT doc_id, 2, CAST(json_object('sku', sku, 'pid', pid, 'p', p, 'pro_sup_sno', pro_sup_sno, 'pro_id', pro_id, 'date_code', date_code, 'lead_time_cn', lead_time_cn, 'lead_time_hk', lead_time_hk, 'spq', spq, 'package', package, 'status', status, 'pro_name', pro_name, 'supplier_id', supplier_id, 'pro_maf', pro_maf, 'moq', moq, 'currency_id', currency_id, 'base_buy_amounts', base_buy_amounts, 'buy_price', buy_price, 'base_price', base_price, 'pro_num', pro_num, 'img_url', img_url, 'bus_type', bus_type, 'pro_desc', pro_desc, 'chrono', chrono, 'pro_sno_md5', pro_sno_md5, 'pro_sup_sno_md5', pro_sup_sno_md5, 'pro_maf_md5', pro_maf_md5, 'cate_id', cate_id) AS VARCHAR)
FROM docs
