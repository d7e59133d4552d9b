-- Requests blocked by another session at each capture (blocker neither NULL nor 0).
WITH d AS (SELECT DISTINCT instance_name, collected_at, database_id, name FROM database_snap)
SELECT a.instance_name, timezone('UTC', a.collected_at) AS collected_at, a.session_id, a.request_id,
       a.login_name, a.host_name, a.blocking_session_id, a.wait_type, a.wait_time,
       d.name AS database_name, a.command
FROM activity_snap a
LEFT JOIN d ON d.instance_name = a.instance_name AND d.collected_at = a.collected_at
           AND d.database_id = a.request_database_id
WHERE a.request_id IS NOT NULL AND a.blocking_session_id <> 0
