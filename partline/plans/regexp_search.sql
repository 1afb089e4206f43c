-- Logged queries occurring as case-sensitive substrings of a house
-- document's part number or supplier part number (values of at most 256
-- characters): hit count and the 20 smallest document ids.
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
), hits AS (
    SELECT DISTINCT q.query, d.doc_id
    FROM queries q
    JOIN d ON (length(d.p) <= 256 AND contains(d.p, q.query))
           OR (length(d.pro_sup_sno) <= 256 AND contains(d.pro_sup_sno, q.query))
)
SELECT query, count(*) AS n_hits, list(doc_id ORDER BY doc_id)[1:20] AS first_ids
FROM hits
GROUP BY query
