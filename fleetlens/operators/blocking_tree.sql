-- Blocking forest per capture from the head blockers (blocker 0); a path stops
-- at the first session it repeats, so a cycle closed by a session's second
-- request is listed once.
WITH RECURSIVE
r AS (SELECT * FROM activity_snap WHERE request_id IS NOT NULL),
heads AS (SELECT DISTINCT instance_name, collected_at, session_id FROM r WHERE blocking_session_id = 0),
edges AS (SELECT DISTINCT instance_name, collected_at, session_id, blocking_session_id
          FROM r WHERE blocking_session_id <> 0),
chain AS (
  SELECT instance_name, collected_at, session_id, 0 AS parent_session, 0 AS lvl,
         'SPID ' || CAST(session_id AS VARCHAR) AS path, [session_id] AS seen, false AS closes
  FROM heads
  UNION ALL
  SELECT e.instance_name, e.collected_at, e.session_id, e.blocking_session_id, c.lvl + 1,
         left(c.path || ' -> SPID ' || CAST(e.session_id AS VARCHAR), 4000),
         list_append(c.seen, e.session_id), list_contains(c.seen, e.session_id)
  FROM chain c JOIN edges e
    ON e.instance_name = c.instance_name AND e.collected_at = c.collected_at
   AND e.blocking_session_id = c.session_id
  WHERE NOT c.closes
),
d AS (SELECT DISTINCT instance_name, collected_at, database_id, name FROM database_snap)
SELECT r.instance_name, timezone('UTC', r.collected_at) AS collected_at, r.session_id, r.request_id,
       r.blocking_session_id, r.login_name, r.host_name, d.name AS database_name, r.wait_type,
       r.wait_time, r.command, CAST(c.lvl AS INTEGER) AS lvl, c.path
FROM r
JOIN chain c ON c.instance_name = r.instance_name AND c.collected_at = r.collected_at
            AND c.session_id = r.session_id AND c.parent_session = r.blocking_session_id
LEFT JOIN d ON d.instance_name = r.instance_name AND d.collected_at = r.collected_at
           AND d.database_id = r.request_database_id
