-- Cluster nodes seen per instance with first and last sighting, event count and latest event type.
SELECT instance_name, node_name, timezone('UTC', min(event_time)) AS first_seen,
       timezone('UTC', max(event_time)) AS last_seen, count(*) AS n_events,
       arg_max(event_type, CASE WHEN event_time IS NOT NULL THEN (event_time, id) END) AS last_event_type
FROM cluster_obs WHERE node_name IS NOT NULL
GROUP BY instance_name, node_name
