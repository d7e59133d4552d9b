-- Statistics objects that belong to user tables.
SELECT s.instance_name, timezone('UTC', s.collected_at) AS collected_at, s.database_id, s.name AS stat_name,
       s.auto_created, s.user_created, s.no_recompute, s.has_filter
FROM statistics s
WHERE EXISTS (SELECT 1 FROM index_snap i WHERE i.instance_name = s.instance_name AND i.collected_at = s.collected_at
              AND i.database_id = s.database_id AND i.object_id = s.object_id AND i.object_type = 'U')
