-- Each database baseline compared with the previous capture that has the database.
WITH s AS (
  SELECT instance_name, collected_at, database_id,
         sum(CASE WHEN upper(type_desc) = 'ROWS' THEN size END) AS rows_pages,
         sum(CASE WHEN upper(type_desc) = 'LOG' THEN size END) AS log_pages
  FROM file_snap GROUP BY instance_name, collected_at, database_id
),
b AS (
  SELECT d.instance_name, d.collected_at, d.database_id, d.name AS database_name, d.compatibility_level,
         d.state_desc, d.recovery_model_desc, d.user_access_desc,
         CAST(round(CAST(s.rows_pages AS DECIMAL(38,6)) * 8 / 1024, 2) AS DECIMAL(18,2)) AS db_size_mb,
         CAST(round(CAST(s.log_pages AS DECIMAL(38,6)) * 8 / 1024, 2) AS DECIMAL(18,2)) AS log_size_mb
  FROM (SELECT DISTINCT * FROM database_snap) d
  LEFT JOIN s ON s.instance_name = d.instance_name AND s.collected_at = d.collected_at AND s.database_id = d.database_id
  WHERE d.database_id > 1
),
c AS (
  SELECT instance_name, collected_at, database_id,
         lag(collected_at) OVER (PARTITION BY instance_name, database_id ORDER BY collected_at) AS prev_collected_at
  FROM (SELECT DISTINCT instance_name, collected_at, database_id FROM b)
),
j AS (
  SELECT b.*, c.prev_collected_at, p.database_id AS prev_id, p.db_size_mb AS p_db, p.log_size_mb AS p_log,
         list_filter([
           CASE WHEN b.compatibility_level IS DISTINCT FROM p.compatibility_level THEN 'compatibility_level' END,
           CASE WHEN b.state_desc IS DISTINCT FROM p.state_desc THEN 'state_desc' END,
           CASE WHEN b.recovery_model_desc IS DISTINCT FROM p.recovery_model_desc THEN 'recovery_model_desc' END,
           CASE WHEN b.user_access_desc IS DISTINCT FROM p.user_access_desc THEN 'user_access_desc' END],
           lambda x: x IS NOT NULL) AS changed
  FROM b JOIN c ON c.instance_name = b.instance_name AND c.collected_at = b.collected_at
                 AND c.database_id = b.database_id
  LEFT JOIN b p ON p.instance_name = b.instance_name AND p.collected_at = c.prev_collected_at
               AND p.database_id = b.database_id
)
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, database_id, database_name,
       timezone('UTC', prev_collected_at) AS prev_collected_at,
       db_size_mb - p_db AS db_size_mb_change, log_size_mb - p_log AS log_size_mb_change,
       array_to_string(CASE WHEN prev_id IS NULL THEN [] ELSE changed END, ',') AS changed_settings,
       CASE WHEN prev_id IS NULL THEN 'new' WHEN len(changed) > 0 THEN 'changed' ELSE 'same' END AS status
FROM j
