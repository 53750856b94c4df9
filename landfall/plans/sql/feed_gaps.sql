-- Seconds between consecutive read landings of each feed.
WITH found AS (
  SELECT feed, file_path, landed_at,
         NOT (starts_with(regexp_extract(file_path, '[^/]*$'), '_')
              OR starts_with(regexp_extract(file_path, '[^/]*$'), '.'))
         AND landed_at = min(landed_at) OVER (PARTITION BY file_path) AS is_read
  FROM file_drops
), gaps AS (
  SELECT feed, file_path, landed_at,
         lag(landed_at) OVER (PARTITION BY feed ORDER BY landed_at, file_path) AS prev
  FROM found WHERE is_read
)
SELECT feed, file_path, landed_at,
       CAST(trunc((epoch_us(landed_at) - epoch_us(prev)) / 1000000) AS BIGINT) AS gap_seconds
FROM gaps WHERE prev IS NOT NULL
