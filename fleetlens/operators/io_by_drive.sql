-- Cumulative I/O per upper-cased first character of the file path, per capture.
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, upper(left(physical_name, 1)) AS drive_letter,
       CAST(sum(num_of_reads) AS BIGINT) AS reads, CAST(sum(num_of_writes) AS BIGINT) AS writes,
       CAST(sum(num_of_bytes_read) AS BIGINT) AS bytes_read,
       CAST(sum(num_of_bytes_written) AS BIGINT) AS bytes_written,
       CAST(sum(io_stall_read_ms) AS BIGINT) AS io_stall_read_ms,
       CAST(sum(io_stall_write_ms) AS BIGINT) AS io_stall_write_ms,
       CAST(sum(io_stall) AS BIGINT) AS io_stall_ms
FROM file_snap
GROUP BY instance_name, collected_at, upper(left(physical_name, 1))
