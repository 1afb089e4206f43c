-- Hourly message counts, rate, running total and nearest-rank delay
-- percentiles (delay from the update time in the body to arrival, clamped to
-- 0.0001..10 s), over messages whose trimmed body is a JSON object with an
-- integer Data.LastUpTime.
WITH b AS (
    SELECT received_at,
           regexp_replace(body,
               '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g') AS body
    FROM price_messages
), s AS (
    SELECT received_at,
           least(greatest((epoch_us(received_at) - CAST(json_extract(body, '$.Data.LastUpTime') AS BIGINT) * 1000000) / 1e6, 0.0001), 10.0) AS delay
    FROM b
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.Data') = 'OBJECT'
      AND json_type(body, '$.Data.LastUpTime') IN ('BIGINT', 'UBIGINT')
), r AS (
    SELECT date_trunc('hour', received_at) AS hour, delay,
           row_number() OVER (PARTITION BY date_trunc('hour', received_at) ORDER BY delay) AS rn,
           count(*) OVER (PARTITION BY date_trunc('hour', received_at)) AS n
    FROM s
), h AS (
    SELECT hour, any_value(n) AS n,
           min(delay) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
           min(delay) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95,
           min(delay) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99,
           max(delay) AS max
    FROM r
    GROUP BY hour
)
SELECT hour, n, n / 3600.0 AS rate,
       CAST(sum(n) OVER (ORDER BY hour) AS BIGINT) AS cumulative,
       p50, p95, p99, max
FROM h
