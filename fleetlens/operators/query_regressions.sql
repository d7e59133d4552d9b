-- Top 20 interval-to-interval increases of a plan's average duration per capture
-- and user database, pairing interval i only with interval i - 1.
WITH r AS (SELECT * FROM querystore_snap WHERE database_id > 4 AND avg_duration IS NOT NULL),
p AS (
  SELECT c.instance_name, c.collected_at, c.database_id, c.query_id, c.plan_id, c.interval_id,
         v.avg_duration AS avg_duration_prev, c.avg_duration AS avg_duration_curr,
         c.avg_duration - v.avg_duration AS delta_duration, c.query_sql_text AS query_text
  FROM r c JOIN r v ON v.instance_name = c.instance_name AND v.collected_at = c.collected_at
                   AND v.database_id = c.database_id AND v.plan_id = c.plan_id
                   AND v.interval_id = c.interval_id - 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instance_name, collected_at, database_id
                               ORDER BY delta_duration DESC, plan_id, interval_id) AS rn
  FROM p
)
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, database_id, query_id, plan_id, interval_id,
       avg_duration_prev, avg_duration_curr, delta_duration, query_text
FROM ranked WHERE rn <= 20
