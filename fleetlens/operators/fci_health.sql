-- Node hosting each instance at each capture: the node of its latest failover at or before the capture.
WITH c AS (SELECT DISTINCT instance_name, collected_at FROM database_snap),
f AS (SELECT instance_name, event_time, node_name FROM cluster_obs
      WHERE event_type = 'failover' AND node_name IS NOT NULL AND event_time IS NOT NULL),
m AS (SELECT DISTINCT instance_name FROM cluster_obs)
SELECT c.instance_name, timezone('UTC', c.collected_at) AS collected_at,
       (SELECT count(*) > 0 FROM m WHERE m.instance_name = c.instance_name) AS is_clustered,
       f.node_name AS active_node, split_part(c.instance_name, '\', 1) AS machine_name,
       c.instance_name AS server_name
FROM c ASOF LEFT JOIN f ON f.instance_name = c.instance_name AND c.collected_at >= f.event_time
