-- Status of every landing: hidden names, first landing of a path is read, later ones relanded.
SELECT drop_id, feed, file_path, landed_at,
       CASE
         WHEN starts_with(regexp_extract(file_path, '[^/]*$'), '_')
           OR starts_with(regexp_extract(file_path, '[^/]*$'), '.') THEN 'hidden'
         WHEN landed_at = min(landed_at) OVER (PARTITION BY file_path) THEN 'read'
         ELSE 'relanded'
       END AS status
FROM file_drops
