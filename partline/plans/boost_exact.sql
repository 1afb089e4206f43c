-- Logged queries whose MD5 equals a house document's stored part-number,
-- supplier part-number or maker hash; weights 4, 3 and 2 multiply.
WITH d AS (
    SELECT CAST(s.sku AS VARCHAR) AS doc_id,
           upper(coalesce(o.pro_sno, '')) AS p,
           upper(coalesce(o.pro_sup_sno, '')) AS pro_sup_sno,
           md5(trim(o.pro_sno)) AS pro_sno_md5,
           md5(trim(o.pro_sup_sno)) AS pro_sup_sno_md5,
           md5(trim(CASE WHEN o.pro_maf = '' THEN m.maf_name ELSE o.pro_maf END)) AS pro_maf_md5
    FROM offers o
    JOIN makers m ON o.maf_id = m.maf_id
    JOIN skus s ON o.id = s.pro_sell_id
    JOIN products pr ON o.pro_id = pr.id
    WHERE o.pro_sup_sno IS NOT NULL AND trim(o.pro_sup_sno) <> ''
      AND o.bus_type IN (101, 102, 103) AND o.status = 1
), q AS (
    SELECT DISTINCT regexp_replace(keywords,
        '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
        '', 'g') AS query
    FROM search_log
), queries AS (
    SELECT query FROM q WHERE query IS NOT NULL AND query <> ''
)
SELECT q.query, d.doc_id,
       CAST((CASE WHEN md5(q.query) = d.pro_sno_md5 THEN 4 ELSE 1 END)
          * (CASE WHEN md5(q.query) = d.pro_sup_sno_md5 THEN 3 ELSE 1 END)
          * (CASE WHEN md5(q.query) = d.pro_maf_md5 THEN 2 ELSE 1 END) AS INTEGER) AS weight
FROM queries q
JOIN d ON md5(q.query) IN (d.pro_sno_md5, d.pro_sup_sno_md5, d.pro_maf_md5)
