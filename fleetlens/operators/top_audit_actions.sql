-- The 10 most frequent audit actions of the 30 days before the report time;
-- the NULL group shows as N/A after grouping and sorts after a literal N/A.
WITH p AS (SELECT date_trunc('day', max(timezone('UTC', event_time))) + INTERVAL 1 DAY AS as_of FROM audit_obs),
g AS (
  SELECT action_id, count(*) AS cnt FROM audit_obs, p
  WHERE timezone('UTC', event_time) >= p.as_of - INTERVAL 30 DAY
    AND timezone('UTC', event_time) < p.as_of
  GROUP BY action_id
)
SELECT coalesce(action_id, 'N/A') AS action_id, cnt FROM g
ORDER BY cnt DESC, coalesce(action_id, 'N/A') COLLATE "binary", action_id IS NULL
LIMIT 10
