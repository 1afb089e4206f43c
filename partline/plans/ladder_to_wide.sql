-- The first ten steps and prices of every normalised offer in numbered
-- columns, each list on its own; missing elements are 0.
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
SELECT row_id,
       coalesce(steps[1], 0) AS step1,
       coalesce(steps[2], 0) AS step2,
       coalesce(steps[3], 0) AS step3,
       coalesce(steps[4], 0) AS step4,
       coalesce(steps[5], 0) AS step5,
       coalesce(steps[6], 0) AS step6,
       coalesce(steps[7], 0) AS step7,
       coalesce(steps[8], 0) AS step8,
       coalesce(steps[9], 0) AS step9,
       coalesce(steps[10], 0) AS step10,
       coalesce(prices[1], 0::DECIMAL(15,6)) AS price1,
       coalesce(prices[2], 0::DECIMAL(15,6)) AS price2,
       coalesce(prices[3], 0::DECIMAL(15,6)) AS price3,
       coalesce(prices[4], 0::DECIMAL(15,6)) AS price4,
       coalesce(prices[5], 0::DECIMAL(15,6)) AS price5,
       coalesce(prices[6], 0::DECIMAL(15,6)) AS price6,
       coalesce(prices[7], 0::DECIMAL(15,6)) AS price7,
       coalesce(prices[8], 0::DECIMAL(15,6)) AS price8,
       coalesce(prices[9], 0::DECIMAL(15,6)) AS price9,
       coalesce(prices[10], 0::DECIMAL(15,6)) AS price10
FROM o
