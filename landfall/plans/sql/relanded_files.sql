-- Paths that landed more than once.
SELECT any_value(feed) AS feed, file_path, count(*) AS landings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT modified_at) = 1 AS same_modified
FROM file_drops
GROUP BY file_path
HAVING count(*) >= 2
