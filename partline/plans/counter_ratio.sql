-- Share of selects among selects and inserts per host and sample time.
WITH s AS (
    SELECT DISTINCT host, name, sampled_at, value FROM counter_samples
), g AS (
    SELECT host, sampled_at,
           max(CASE WHEN name = 'Com_select__DELTA' THEN TRY_CAST(value AS BIGINT) END) AS a,
           max(CASE WHEN name = 'Com_insert__DELTA' THEN TRY_CAST(value AS BIGINT) END) AS b
    FROM s
    GROUP BY host, sampled_at
)
SELECT host, sampled_at,
       CASE WHEN a + b <> 0 THEN CAST(a AS DOUBLE) / (a + b) * 100 END AS ratio
FROM g
WHERE a IS NOT NULL AND b IS NOT NULL
