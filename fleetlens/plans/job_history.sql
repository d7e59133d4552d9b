-- One row per finished job run, by its newest observation.
WITH o AS (
    SELECT *, CASE lower(trim(last_run_status)) WHEN 'failed' THEN 0 WHEN 'succeeded' THEN 1 WHEN 'retry' THEN 2
                   WHEN 'canceled' THEN 3 WHEN 'cancelled' THEN 3 END AS run_status
    FROM job_obs)
SELECT instance_name, job_name, timezone('UTC', last_run_time) AS run_at, run_status, last_run_message AS message,
       timezone('UTC', collected_at) AS collected_at
FROM o WHERE run_status IS NOT NULL AND last_run_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instance_name, job_name, last_run_time ORDER BY o.collected_at DESC, id DESC) = 1
