-- Latest failure of each job failed in the 30 days before the report time, top 10.
WITH p AS (SELECT date_trunc('day', max(timezone('UTC', collected_at))) + INTERVAL 1 DAY AS as_of FROM job_obs)
SELECT instance_name, job_name, max(timezone('UTC', last_run_time)) AS last_failed_at
FROM job_obs, p
WHERE lower(trim(last_run_status)) = 'failed'
  AND timezone('UTC', collected_at) >= p.as_of - INTERVAL 30 DAY
  AND timezone('UTC', collected_at) < p.as_of
GROUP BY instance_name, job_name
ORDER BY last_failed_at DESC NULLS LAST, instance_name, job_name
LIMIT 10
