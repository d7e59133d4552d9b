-- I/O of every file since its previous capture; a counter lower than before means a restart,
-- and then the current values are the counts since it.
WITH f AS (SELECT DISTINCT * FROM file_snap),
p AS (
  SELECT *,
         lag(collected_at) OVER w AS prev_collected_at,
         lag(num_of_reads) OVER w AS p_reads, lag(num_of_writes) OVER w AS p_writes,
         lag(num_of_bytes_read) OVER w AS p_bytes_read, lag(num_of_bytes_written) OVER w AS p_bytes_written,
         lag(io_stall_read_ms) OVER w AS p_stall_read, lag(io_stall_write_ms) OVER w AS p_stall_write
  FROM f
  WINDOW w AS (PARTITION BY instance_name, database_id, file_id ORDER BY collected_at)
),
r AS (
  SELECT *, (num_of_reads < p_reads OR num_of_writes < p_writes OR num_of_bytes_read < p_bytes_read
             OR num_of_bytes_written < p_bytes_written OR io_stall_read_ms < p_stall_read
             OR io_stall_write_ms < p_stall_write) AS counters_reset
  FROM p WHERE prev_collected_at IS NOT NULL
),
d AS (
  SELECT instance_name, timezone('UTC', collected_at) AS collected_at, timezone('UTC', prev_collected_at) AS prev_collected_at,
         database_id, file_id, type_desc, physical_name,
         (epoch_us(collected_at) - epoch_us(prev_collected_at)) / 1000000.0 AS interval_sec,
         CASE WHEN counters_reset THEN num_of_reads ELSE num_of_reads - p_reads END AS reads,
         CASE WHEN counters_reset THEN num_of_writes ELSE num_of_writes - p_writes END AS writes,
         CASE WHEN counters_reset THEN num_of_bytes_read ELSE num_of_bytes_read - p_bytes_read END AS bytes_read,
         CASE WHEN counters_reset THEN num_of_bytes_written ELSE num_of_bytes_written - p_bytes_written END
           AS bytes_written,
         CASE WHEN counters_reset THEN io_stall_read_ms ELSE io_stall_read_ms - p_stall_read END AS io_stall_read_ms,
         CASE WHEN counters_reset THEN io_stall_write_ms ELSE io_stall_write_ms - p_stall_write END AS io_stall_write_ms,
         counters_reset, r.collected_at AS raw_collected_at
  FROM r
)
SELECT d.instance_name, d.collected_at, d.prev_collected_at, d.database_id, n.name AS database_name, d.file_id,
       d.type_desc, d.physical_name, d.interval_sec, d.reads, d.writes, d.bytes_read, d.bytes_written,
       d.io_stall_read_ms, d.io_stall_write_ms, d.counters_reset,
       CASE WHEN d.reads > 0 THEN d.io_stall_read_ms / d.reads END AS avg_read_ms,
       CASE WHEN d.writes > 0 THEN d.io_stall_write_ms / d.writes END AS avg_write_ms
FROM d
LEFT JOIN (SELECT DISTINCT instance_name, collected_at, database_id, name FROM database_snap) n
  ON n.instance_name = d.instance_name AND n.collected_at = d.raw_collected_at AND n.database_id = d.database_id
