-- Cumulative I/O of every file at each capture, with the database name of that capture.
SELECT f.instance_name, timezone('UTC', f.collected_at) AS collected_at, f.database_id, d.name AS database_name,
       f.file_id, f.type_desc, f.physical_name, f.num_of_reads AS reads, f.num_of_writes AS writes,
       f.num_of_bytes_read AS bytes_read, f.num_of_bytes_written AS bytes_written,
       f.io_stall_read_ms, f.io_stall_write_ms, f.io_stall
FROM file_snap f
LEFT JOIN (SELECT DISTINCT instance_name, collected_at, database_id, name FROM database_snap) d
  ON d.instance_name = f.instance_name AND d.collected_at = f.collected_at AND d.database_id = f.database_id
