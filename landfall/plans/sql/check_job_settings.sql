-- Each profile's settings as the job reads them, with their status.
WITH wanted AS (
  SELECT p.profile, s.setting
  FROM (SELECT DISTINCT profile FROM job_settings) p,
       (SELECT unnest(['env.parallelism', 'checkpoint.path', 'checkpoint.interval.ms',
                       'batch.size', 'batch.interval.ms', 'jdbc.url', 'jdbc.driver',
                       'jdbc.username', 'jdbc.password', 'csv.path.customers',
                       'csv.path.orders']) AS setting) s
), latest AS (
  SELECT profile, setting, arg_max(value, line_no) AS raw
  FROM job_settings GROUP BY profile, setting
)
SELECT w.profile, w.setting, ltrim(l.raw, E' \t\f') AS value,
       CASE
         WHEN l.raw IS NULL THEN 'missing'
         WHEN regexp_full_match(l.raw, '[\s]*') THEN 'blank'
         WHEN w.setting IN ('env.parallelism', 'checkpoint.interval.ms', 'batch.size', 'batch.interval.ms')
              AND NOT (regexp_full_match(ltrim(l.raw, E' \t\f'), '[+-]?[0-9]+')
                       AND try_cast(ltrim(l.raw, E' \t\f') AS INTEGER) IS NOT NULL) THEN 'not_integer'
         ELSE 'ok'
       END AS status
FROM wanted w LEFT JOIN latest l USING (profile, setting)
