-- Reorganize (5 to 30 inclusive) or rebuild (over 30) commands for rowstore indexes
-- of user tables in the online user databases of the same capture.
WITH u AS (SELECT DISTINCT instance_name, collected_at, database_id FROM database_snap
           WHERE database_id > 4 AND state = 0),
i AS (
  SELECT x.*, CASE WHEN x.avg_fragmentation_in_percent > 30 THEN 'REBUILD WITH (ONLINE=ON)'
                   WHEN x.avg_fragmentation_in_percent >= 5 THEN 'REORGANIZE' END AS action
  FROM index_snap x
  WHERE x.object_type = 'U' AND x.index_id > 0 AND x.index_type IN ('CLUSTERED', 'NONCLUSTERED')
    AND EXISTS (SELECT 1 FROM u WHERE u.instance_name = x.instance_name AND u.collected_at = x.collected_at
                                  AND u.database_id = x.database_id)
)
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, database_name, object_name, index_name,
       avg_fragmentation_in_percent AS fragmentation, action,
       'ALTER INDEX [' || replace(index_name, ']', ']]') || '] ON [' || replace(object_name, ']', ']]')
       || '] ' || action || ';' AS command
FROM i WHERE action IS NOT NULL
