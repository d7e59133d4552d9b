-- Every failover with the node of the instance's previous failover and the node it moved to.
SELECT instance_name, timezone('UTC', event_time) AS event_time,
       lag(node_name) OVER (PARTITION BY instance_name ORDER BY event_time, id) AS from_node,
       node_name AS to_node, message, id
FROM cluster_obs
WHERE event_type = 'failover' AND event_time IS NOT NULL AND node_name IS NOT NULL
