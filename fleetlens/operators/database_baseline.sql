-- Settings and sizes (MB, half up to 2 decimals) of each database with id > 1 at each capture.
WITH s AS (
  SELECT instance_name, collected_at, database_id,
         sum(CASE WHEN upper(type_desc) = 'ROWS' THEN size END) AS rows_pages,
         sum(CASE WHEN upper(type_desc) = 'LOG' THEN size END) AS log_pages,
         sum(CASE WHEN upper(type_desc) = 'LOG' THEN space_used END) AS log_used_pages
  FROM file_snap GROUP BY instance_name, collected_at, database_id
)
SELECT d.instance_name, timezone('UTC', d.collected_at) AS collected_at, d.name AS database_name, d.database_id,
       d.compatibility_level, d.state_desc, d.recovery_model_desc, d.user_access_desc,
       CAST(round(CAST(s.rows_pages AS DECIMAL(38,6)) * 8 / 1024, 2) AS DECIMAL(18,2)) AS db_size_mb,
       CAST(round(CAST(s.log_pages AS DECIMAL(38,6)) * 8 / 1024, 2) AS DECIMAL(18,2)) AS log_size_mb,
       CAST(round(CAST(s.log_used_pages AS DECIMAL(38,6)) * 8 / 1024, 2) AS DECIMAL(18,2)) AS log_used_mb
FROM (SELECT DISTINCT * FROM database_snap) d
LEFT JOIN s ON s.instance_name = d.instance_name AND s.collected_at = d.collected_at
           AND s.database_id = d.database_id
WHERE d.database_id > 1
