-- The failed-job alert at every half-hour tick: a row collected at t belongs to
-- the one tick T with T - 30 minutes <= t < T.
WITH m AS (
  SELECT timezone('UTC', collected_at) AS t,
         coalesce(instance_name, '') || ': ' || coalesce(job_name, '') || ' @ '
         || coalesce(strftime(timezone('UTC', last_run_time), '%Y-%m-%d %H:%M'), '') || ' - '
         || coalesce(last_run_message, '') AS line
  FROM job_obs WHERE lower(trim(last_run_status)) = 'failed' AND collected_at IS NOT NULL
),
x AS (SELECT time_bucket(INTERVAL 30 MINUTE, t) + INTERVAL 30 MINUTE AS as_of, line FROM m)
SELECT as_of, '[ALERT] Job failures detected' AS subject, count(*) AS n,
       array_to_string(list_slice(list(line ORDER BY line COLLATE "binary"), 1, 1000), chr(10)) AS body
FROM x GROUP BY as_of
