-- Top 20 wait types per capture by total wait time among current requests.
WITH w AS (
  SELECT instance_name, collected_at, wait_type, count(*) AS waiting_tasks,
         CAST(sum(wait_time) AS BIGINT) AS wait_duration_ms_sum
  FROM activity_snap WHERE request_id IS NOT NULL AND wait_type IS NOT NULL
  GROUP BY instance_name, collected_at, wait_type
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instance_name, collected_at
                               ORDER BY wait_duration_ms_sum DESC NULLS LAST, wait_type COLLATE "binary") AS rn
  FROM w
)
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, wait_type, waiting_tasks,
       wait_duration_ms_sum
FROM ranked WHERE rn <= 20
