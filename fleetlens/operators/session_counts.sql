-- Distinct sessions, running sessions and user sessions per capture.
SELECT instance_name, timezone('UTC', collected_at) AS collected_at,
       count(DISTINCT session_id) AS sessions_total,
       count(DISTINCT CASE WHEN lower(session_status) = 'running' THEN session_id END) AS sessions_running,
       count(DISTINCT CASE WHEN is_user_process THEN session_id END) AS user_sessions
FROM activity_snap GROUP BY instance_name, collected_at
