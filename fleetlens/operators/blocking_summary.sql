-- Blocking per instance and UTC day: captures, captures with a blocked request, blocked requests
-- (copies once), the longest blocked wait, and the login that blocked most requests (ties by login).
WITH caps AS (
  SELECT instance_name, CAST(timezone('UTC', collected_at) AS DATE) AS day,
         bool_or(coalesce(request_id IS NOT NULL AND blocking_session_id <> 0, false)) AS has_blocking
  FROM activity_snap GROUP BY instance_name, collected_at
),
per_caps AS (
  SELECT instance_name, day, count(*) AS n_captures, count(*) FILTER (WHERE has_blocking) AS captures_with_blocking
  FROM caps GROUP BY instance_name, day
),
blocked AS (
  SELECT DISTINCT instance_name, collected_at, session_id, request_id, blocking_session_id, wait_time
  FROM activity_snap WHERE request_id IS NOT NULL AND blocking_session_id <> 0
),
per_day AS (
  SELECT instance_name, CAST(timezone('UTC', collected_at) AS DATE) AS day, count(*) AS blocked_requests,
         max(wait_time) AS max_blocked_wait_ms
  FROM blocked GROUP BY ALL
),
logins AS (
  SELECT instance_name, collected_at, session_id, max(login_name) AS login FROM activity_snap GROUP BY ALL
),
by_login AS (
  SELECT b.instance_name, CAST(timezone('UTC', b.collected_at) AS DATE) AS day, l.login, count(*) AS n
  FROM blocked b JOIN logins l ON l.instance_name = b.instance_name AND l.collected_at = b.collected_at
                              AND l.session_id = b.blocking_session_id
  WHERE l.login IS NOT NULL GROUP BY ALL
),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instance_name, day ORDER BY n DESC, login) AS rn
                 FROM by_login) WHERE rn = 1
)
SELECT c.instance_name, c.day, c.n_captures, c.captures_with_blocking, coalesce(p.blocked_requests, 0) AS blocked_requests,
       p.max_blocked_wait_ms, t.login AS top_blocker_login, t.n AS top_blocker_blocked
FROM per_caps c
LEFT JOIN per_day p ON p.instance_name = c.instance_name AND p.day = c.day
LEFT JOIN top t ON t.instance_name = c.instance_name AND t.day = c.day
