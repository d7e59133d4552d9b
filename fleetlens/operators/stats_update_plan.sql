-- Per database, one UPDATE STATISTICS line per user table: FULLSCAN for msdb,
-- RESAMPLE for the online user databases of the same capture.
WITH u AS (SELECT DISTINCT instance_name, collected_at, database_id FROM database_snap
           WHERE database_id > 4 AND state = 0),
t AS (
  SELECT instance_name, collected_at, database_id, object_id, max(database_name) AS database_name,
         max(schema_name) AS schema_name, max(object_name) AS object_name
  FROM index_snap WHERE object_type = 'U'
  GROUP BY instance_name, collected_at, database_id, object_id
),
m AS (
  SELECT t.*, CASE WHEN t.database_name = 'msdb' THEN 'FULLSCAN'
                   WHEN u.database_id IS NOT NULL THEN 'RESAMPLE' END AS mode
  FROM t LEFT JOIN u ON u.instance_name = t.instance_name AND u.collected_at = t.collected_at
                    AND u.database_id = t.database_id
)
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, database_name, count(*) AS n_tables,
       string_agg('UPDATE STATISTICS [' || replace(schema_name, ']', ']]') || '].[' || replace(object_name, ']', ']]')
                  || '] WITH ' || mode || ';' || chr(10), ''
                  ORDER BY schema_name COLLATE "binary", object_name COLLATE "binary") AS script
FROM m WHERE mode IS NOT NULL
GROUP BY instance_name, collected_at, database_id, database_name
