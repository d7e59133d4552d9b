-- Fragmentation of every user-table index at its first and latest capture with a known value,
-- the change between them and per day, the highest value, and the latest names and page count.
WITH u AS (SELECT * FROM index_snap WHERE object_type = 'U'),
agg AS (
  SELECT instance_name, database_id, object_id, index_id,
         count(DISTINCT collected_at) AS n_captures,
         min(collected_at) FILTER (WHERE avg_fragmentation_in_percent IS NOT NULL) AS first_at,
         max(collected_at) FILTER (WHERE avg_fragmentation_in_percent IS NOT NULL) AS last_at,
         max(avg_fragmentation_in_percent) AS max_fragmentation,
         max(collected_at) AS latest_at
  FROM u GROUP BY instance_name, database_id, object_id, index_id
),
at_time AS (
  SELECT DISTINCT instance_name, database_id, object_id, index_id, collected_at, database_name, object_name,
         index_name, page_count, avg_fragmentation_in_percent
  FROM u
)
SELECT a.instance_name, a.database_id, l.database_name, a.object_id, l.object_name, a.index_id, l.index_name,
       a.n_captures, timezone('UTC', a.first_at) AS first_collected_at,
       f.avg_fragmentation_in_percent AS first_fragmentation,
       timezone('UTC', a.last_at) AS last_collected_at, z.avg_fragmentation_in_percent AS last_fragmentation,
       z.avg_fragmentation_in_percent - f.avg_fragmentation_in_percent AS fragmentation_change,
       CASE WHEN a.last_at > a.first_at
            THEN (z.avg_fragmentation_in_percent - f.avg_fragmentation_in_percent)
                 / ((epoch_us(a.last_at) - epoch_us(a.first_at)) / 86400000000.0) END AS change_per_day,
       a.max_fragmentation, l.page_count
FROM agg a
JOIN at_time l ON l.instance_name = a.instance_name AND l.database_id = a.database_id
              AND l.object_id = a.object_id AND l.index_id = a.index_id AND l.collected_at = a.latest_at
LEFT JOIN at_time f ON f.instance_name = a.instance_name AND f.database_id = a.database_id
                   AND f.object_id = a.object_id AND f.index_id = a.index_id AND f.collected_at = a.first_at
LEFT JOIN at_time z ON z.instance_name = a.instance_name AND z.database_id = a.database_id
                   AND z.object_id = a.object_id AND z.index_id = a.index_id AND z.collected_at = a.last_at
