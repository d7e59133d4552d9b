-- Role and health of availability-group replicas, at captures that report the feature as on.
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, ag_name, role_desc,
       synchronization_health_desc AS sync_health_desc, name AS replica_server_name
FROM catalog_snap c
WHERE kind = 'ag_replicas' AND coalesce(role_desc, synchronization_health_desc) IS NOT NULL
  AND EXISTS (SELECT 1 FROM server_properties p
              WHERE p.instance_name = c.instance_name AND p.collected_at = c.collected_at
                AND property = 'IsHadrEnabled' AND lower(trim(value)) IN ('1', 'true'))
