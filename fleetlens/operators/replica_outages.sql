-- Unbroken runs of unhealthy captures of each replica, with the cluster events between the healthy ones around them.
WITH o AS (
    SELECT instance_name, ag_name, name, collected_at, synchronization_health_desc <> 'HEALTHY' AS bad, coalesce(role_desc = 'PRIMARY', false) AS prim
    FROM catalog_snap c
    WHERE kind = 'ag_replicas' AND synchronization_health_desc IS NOT NULL
      AND EXISTS (SELECT 1 FROM server_properties p
                  WHERE p.instance_name = c.instance_name AND p.collected_at = c.collected_at
                    AND property = 'IsHadrEnabled' AND lower(trim(value)) IN ('1', 'true'))),
r AS (
    SELECT *, count(*) FILTER (NOT bad) OVER (PARTITION BY instance_name, ag_name, name ORDER BY collected_at) AS healthy_so_far,
           max(CASE WHEN NOT bad THEN collected_at END) OVER (PARTITION BY instance_name, ag_name, name ORDER BY collected_at) AS healthy_before,
           min(CASE WHEN NOT bad THEN collected_at END) OVER (PARTITION BY instance_name, ag_name, name ORDER BY collected_at
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS healthy_after
    FROM o),
g AS (
    SELECT instance_name, ag_name, name, healthy_so_far, any_value(healthy_before) AS before, any_value(healthy_after) AS ended,
           min(collected_at) AS a, max(collected_at) AS b, count(*) AS n, bool_or(prim) AS was_primary
    FROM r WHERE bad GROUP BY ALL)
SELECT instance_name, ag_name, name AS replica_server_name, timezone('UTC', a) AS started_at, timezone('UTC', ended) AS ended_at,
       n AS captures, was_primary,
       (SELECT count(*) FROM cluster_obs e WHERE e.instance_name = g.instance_name
        AND e.event_time BETWEEN coalesce(g.before, g.a) AND coalesce(g.ended, g.b)) AS cluster_events
FROM g
