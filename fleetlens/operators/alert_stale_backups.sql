-- Stale-backup alert at the report time: rows collected in the 2 hours before it.
WITH p AS (SELECT date_trunc('day', max(timezone('UTC', collected_at))) + INTERVAL 1 DAY AS as_of FROM backup_obs),
m AS (
  SELECT coalesce(instance_name, '') || '.' || coalesce(database_name, '') || ': FULL='
         || coalesce(strftime(timezone('UTC', last_full), '%Y-%m-%d %H:%M'), '') || ' LOG='
         || coalesce(strftime(timezone('UTC', last_log), '%Y-%m-%d %H:%M'), '') AS line
  FROM backup_obs, p
  WHERE is_stale AND timezone('UTC', collected_at) >= p.as_of - INTERVAL 2 HOUR
    AND timezone('UTC', collected_at) < p.as_of
)
SELECT '[ALERT] Stale backups detected' AS subject, count(*) AS n,
       string_agg(line, chr(10) ORDER BY line COLLATE "binary") AS body
FROM m HAVING count(*) > 0
