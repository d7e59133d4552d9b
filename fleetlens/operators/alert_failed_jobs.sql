-- Failed-job alert at the report time: failures collected in the 30 minutes before it.
WITH p AS (SELECT date_trunc('day', max(timezone('UTC', collected_at))) + INTERVAL 1 DAY AS as_of FROM job_obs),
m AS (
  SELECT coalesce(instance_name, '') || ': ' || coalesce(job_name, '') || ' @ '
         || coalesce(strftime(timezone('UTC', last_run_time), '%Y-%m-%d %H:%M'), '') || ' - '
         || coalesce(last_run_message, '') AS line
  FROM job_obs, p
  WHERE lower(trim(last_run_status)) = 'failed'
    AND timezone('UTC', collected_at) >= p.as_of - INTERVAL 30 MINUTE
    AND timezone('UTC', collected_at) < p.as_of
)
SELECT '[ALERT] Job failures detected' AS subject, count(*) AS n,
       string_agg(line, chr(10) ORDER BY line COLLATE "binary") AS body
FROM m HAVING count(*) > 0
