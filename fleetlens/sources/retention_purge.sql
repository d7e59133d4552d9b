-- Backup history kept by a 60-day retention at the report time; the cutoff itself stays.
WITH p AS (
  SELECT date_trunc('day', max(t)) + INTERVAL 1 DAY AS as_of FROM (
    SELECT max(timezone('UTC', collected_at)) AS t FROM backup_obs
    UNION ALL SELECT max(timezone('UTC', collected_at)) FROM job_obs)
)
SELECT id, instance_name, timezone('UTC', collected_at) AS collected_at, database_name,
       timezone('UTC', last_full) AS last_full, timezone('UTC', last_diff) AS last_diff,
       timezone('UTC', last_log) AS last_log, recovery_model, is_stale
FROM backup_obs, p
WHERE timezone('UTC', collected_at) >= p.as_of - INTERVAL 60 DAY
