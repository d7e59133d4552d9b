-- The stale-backup alert at every half-hour tick: a row collected at t belongs to
-- the four ticks T with T - 2 hours <= t < T.
WITH m AS (
  SELECT timezone('UTC', collected_at) AS t,
         coalesce(instance_name, '') || '.' || coalesce(database_name, '') || ': FULL='
         || coalesce(strftime(timezone('UTC', last_full), '%Y-%m-%d %H:%M'), '') || ' LOG='
         || coalesce(strftime(timezone('UTC', last_log), '%Y-%m-%d %H:%M'), '') AS line
  FROM backup_obs WHERE is_stale AND collected_at IS NOT NULL
),
x AS (
  SELECT time_bucket(INTERVAL 30 MINUTE, t) + to_minutes(CAST(30 * k AS BIGINT)) AS as_of, line
  FROM m, range(1, 5) r(k)
)
SELECT as_of, '[ALERT] Stale backups detected' AS subject, count(*) AS n,
       array_to_string(list_slice(list(line ORDER BY line COLLATE "binary"), 1, 1000), chr(10)) AS body
FROM x GROUP BY as_of
