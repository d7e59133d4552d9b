-- Size, used and free space (MB) and used percent of every file at each capture.
WITH d AS (SELECT DISTINCT instance_name, collected_at, database_id, name FROM database_snap),
f AS (
  SELECT f.*, d.name AS database_name,
         CAST(round(CAST(f.size AS DECIMAL(38,6)) * 8 / 1024, 2) AS DECIMAL(18,2)) AS size_mb,
         CAST(round(CAST(f.space_used AS DECIMAL(38,6)) * 8 / 1024, 2) AS DECIMAL(18,2)) AS used_mb
  FROM file_snap f LEFT JOIN d ON d.instance_name = f.instance_name AND d.collected_at = f.collected_at
                              AND d.database_id = f.database_id
)
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, database_id, database_name, file_id, type_desc,
       physical_name, size_mb, used_mb, size_mb - used_mb AS free_mb,
       CASE WHEN size > 0 THEN round(space_used * 100.0 / size, 2) END AS used_pct
FROM f
