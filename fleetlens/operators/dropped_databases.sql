-- User databases missing from their instance's latest capture.
WITH caps AS (SELECT DISTINCT instance_name, collected_at FROM database_snap),
latest AS (SELECT instance_name, max(collected_at) AS latest FROM caps GROUP BY instance_name),
seen AS (
  SELECT instance_name, name, max(collected_at) AS last_seen, arg_max(database_id, (collected_at, database_id)) AS database_id
  FROM database_snap WHERE database_id > 4 GROUP BY instance_name, name
)
SELECT s.instance_name, s.name AS database_name, timezone('UTC', s.last_seen) AS last_seen,
       (SELECT count(*) FROM caps c WHERE c.instance_name = s.instance_name AND c.collected_at > s.last_seen) AS captures_missed,
       (SELECT CAST(round(CAST(sum(f.size) AS DECIMAL(38,6)) * 8 / 1024, 2) AS DECIMAL(18,2)) FROM file_snap f
        WHERE f.instance_name = s.instance_name AND f.collected_at = s.last_seen AND f.database_id = s.database_id
          AND f.type_desc = 'ROWS') AS last_size_mb,
       (SELECT timezone('UTC', max(b.last_full)) FROM backup_obs b
        WHERE b.instance_name = s.instance_name AND b.database_name = s.name) AS last_full
FROM seen s JOIN latest l USING (instance_name)
WHERE s.last_seen < l.latest
