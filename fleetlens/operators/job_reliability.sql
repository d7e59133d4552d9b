-- Per job: distinct runs of the 30 days before the report time (by collected_at), each with the
-- latest non-null status recorded for it; failed and succeeded runs, failed share, latest run and failure.
WITH report_time AS (
  SELECT date_trunc('day', max(timezone('UTC', collected_at))) + INTERVAL 1 DAY AS t FROM job_obs
),
runs AS (
  SELECT instance_name, job_name, last_run_time,
         arg_max(last_run_status, (collected_at, id)) AS status
  FROM job_obs, report_time
  WHERE timezone('UTC', collected_at) >= report_time.t - INTERVAL 30 DAY
    AND timezone('UTC', collected_at) < report_time.t
    AND last_run_time IS NOT NULL
  GROUP BY instance_name, job_name, last_run_time
),
per_job AS (
  SELECT instance_name, job_name, count(*) AS n_runs,
         count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS n_failed,
         count(*) FILTER (WHERE lower(trim(status)) = 'succeeded') AS n_succeeded,
         max(last_run_time) AS last_run_time,
         arg_max_null(status, last_run_time) AS last_status,
         max(last_run_time) FILTER (WHERE lower(trim(status)) = 'failed') AS last_failed_at
  FROM runs GROUP BY instance_name, job_name
)
SELECT instance_name, job_name, n_runs, n_failed, n_succeeded,
       round(CAST(n_failed AS DECIMAL(20, 0)) * 100 / n_runs, 2)::DECIMAL(5, 2) AS failed_pct,
       timezone('UTC', last_run_time) AS last_run_time, last_status,
       timezone('UTC', last_failed_at) AS last_failed_at
FROM per_job
