-- The 50 most recently collected job rows, of any status.
SELECT id, instance_name, timezone('UTC', collected_at) AS collected_at, job_name, last_run_status,
       timezone('UTC', last_run_time) AS last_run_time, last_run_message
FROM job_obs
ORDER BY collected_at DESC, instance_name, job_name, id
LIMIT 50
