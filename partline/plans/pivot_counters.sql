-- One wide record per host and sample time; values kept as text.
WITH s AS (
    SELECT DISTINCT host, name, sampled_at, value FROM counter_samples
)
SELECT host, sampled_at,
       max(CASE WHEN name = 'Com_select__DELTA' THEN value END) AS Com_select__DELTA,
       max(CASE WHEN name = 'Com_insert__DELTA' THEN value END) AS Com_insert__DELTA,
       max(CASE WHEN name = 'Com_update__DELTA' THEN value END) AS Com_update__DELTA,
       max(CASE WHEN name = 'Innodb_rows_read__DELTA' THEN value END) AS Innodb_rows_read__DELTA,
       max(CASE WHEN name = 'Bytes_sent__DELTA' THEN value END) AS Bytes_sent__DELTA,
       max(CASE WHEN name = 'Threads_connected' THEN value END) AS Threads_connected,
       max(CASE WHEN name = 'Slave_running' THEN value END) AS Slave_running,
       max(CASE WHEN name = 'Uptime' THEN value END) AS Uptime
FROM s
GROUP BY host, sampled_at
