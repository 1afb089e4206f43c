-- Normalised scraped offers as appended to the offer store, stamped with
-- the load time 2024-07-01 00:00 UTC.
WITH o AS (
SELECT row_id, site, keyword, url, fetched_at,
           regexp_replace(part, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g') AS part,
           regexp_replace(maker, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS maker,
           coalesce(TRY_CAST(regexp_extract(regexp_replace(stock_text, '[^0-9.]', '', 'g'), '^([0-9]+)', 1) AS BIGINT), 0) AS stock,
           coalesce(TRY_CAST(regexp_extract(regexp_replace(moq_text, '[^0-9.]', '', 'g'), '^([0-9]+)', 1) AS BIGINT), 0) AS moq,
           list_transform(coalesce(step_texts, []), lambda x: coalesce(TRY_CAST(regexp_extract(
               regexp_replace(regexp_extract(x, '^([^~-]*)', 1), '[^0-9.]', '', 'g'), '^([0-9]+)', 1) AS BIGINT), 0)) AS steps,
           list_transform(coalesce(price_texts, []), lambda x: coalesce(TRY_CAST(round(TRY_CAST(regexp_extract(
               regexp_replace(x, '[^0-9.]', '', 'g'), '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(38,12)), 6) AS DECIMAL(15,6)), 0::DECIMAL(15,6))) AS prices
    FROM scraped_rows
    WHERE status = 0
)
SELECT *, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS load_time FROM o
