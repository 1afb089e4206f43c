-- Search documents of the sixteen registered suppliers in one pass; the
-- shown maker is the maker-list name, its hash uses the offer's own name
-- when present.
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
       upper(coalesce(m.maf_name, '')) AS pro_maf,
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
       'sup' || lpad(CAST(o.supplier_id AS VARCHAR), 2, '0') AS target
FROM offers o
JOIN makers m ON o.maf_id = m.maf_id
JOIN skus s ON o.id = s.pro_sell_id
WHERE o.pro_sup_sno IS NOT NULL AND trim(o.pro_sup_sno) <> ''
  AND o.bus_type = 2 AND o.status = 1
  AND o.supplier_id IN (1, 2, 3, 4, 7, 10, 11, 13, 14, 20, 22, 23, 26, 27, 33, 34)
