-- Fleet health counters at the report time (UTC midnight after the newest observation).
WITH p AS (
  SELECT date_trunc('day', max(t)) + INTERVAL 1 DAY AS as_of FROM (
    SELECT max(timezone('UTC', collected_at)) AS t FROM backup_obs
    UNION ALL SELECT max(timezone('UTC', collected_at)) FROM job_obs
    UNION ALL SELECT max(timezone('UTC', event_time)) FROM cluster_obs
    UNION ALL SELECT max(timezone('UTC', event_time)) FROM audit_obs)
)
SELECT
  (SELECT count(*) FROM backup_obs, p WHERE is_stale
     AND timezone('UTC', collected_at) >= p.as_of - INTERVAL 2 HOUR
     AND timezone('UTC', collected_at) < p.as_of) AS stale_backups,
  (SELECT count(*) FROM job_obs, p WHERE lower(trim(last_run_status)) = 'failed'
     AND timezone('UTC', collected_at) >= p.as_of - INTERVAL 2 HOUR
     AND timezone('UTC', collected_at) < p.as_of) AS failed_jobs_2h,
  (SELECT count(*) FROM cluster_obs, p
    WHERE timezone('UTC', event_time) >= p.as_of - INTERVAL 24 HOUR
      AND timezone('UTC', event_time) < p.as_of) AS cluster_events_24h,
  (SELECT count(*) FROM audit_obs, p
    WHERE timezone('UTC', event_time) >= p.as_of - INTERVAL 24 HOUR
      AND timezone('UTC', event_time) < p.as_of) AS audit_events_24h
