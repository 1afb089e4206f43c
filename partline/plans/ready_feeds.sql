-- Feed files complete and due at 2024-06-30 12:00 UTC, the last sync having
-- been at 2024-06-29 12:00 UTC: the latest listing of each path not after
-- the check, a dated feed name of that day or the day before, not empty,
-- unchanged for ten minutes and changed after the last sync less ten minutes.
WITH seen AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, file_id DESC) AS rn
    FROM feed_files
    WHERE listed_at <= TIMESTAMPTZ '2024-06-30 12:00:00+00'
)
SELECT path, supplier_code, name, size_bytes, modified_at
FROM seen
WHERE rn = 1
  AND regexp_full_match(name, '(stock|price)_(20240630|20240629)(_[0-9]+)?\.(csv\.gz|zip)')
  AND size_bytes > 0
  AND modified_at <= TIMESTAMPTZ '2024-06-30 11:50:00+00'
  AND modified_at + INTERVAL 10 MINUTE > TIMESTAMPTZ '2024-06-29 12:00:00+00'
