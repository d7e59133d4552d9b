-- CPU of cached statements that last ran in the hour before each capture, for the 50 busiest databases.
WITH s AS (
    SELECT instance_name, collected_at, name, total_worker_time, last_execution_time, max(database_id) AS database_id
    FROM catalog_snap
    WHERE kind = 'plan_cache' AND last_execution_time BETWEEN collected_at - INTERVAL 60 MINUTE AND collected_at
    GROUP BY ALL),
t AS (
    SELECT instance_name, collected_at, database_id, sum(total_worker_time) / 1000.0 AS ms
    FROM s WHERE database_id IS NOT NULL GROUP BY instance_name, collected_at, database_id
    QUALIFY row_number() OVER (PARTITION BY instance_name, collected_at ORDER BY ms DESC, database_id) <= 50)
SELECT t.instance_name, timezone('UTC', t.collected_at) AS collected_at, t.database_id, d.name AS database_name,
       t.ms AS worker_time_ms_approx
FROM t LEFT JOIN database_snap d USING (instance_name, collected_at, database_id)
