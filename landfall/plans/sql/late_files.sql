-- Landings of files modified at least an hour before they landed.
SELECT drop_id, feed, file_path, modified_at, landed_at,
       CAST(trunc((epoch_us(landed_at) - epoch_us(modified_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM file_drops
WHERE epoch_us(landed_at) - epoch_us(modified_at) >= CAST(3600000000 AS BIGINT)
