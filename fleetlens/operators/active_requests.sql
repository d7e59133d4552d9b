-- Top 50 requests by CPU per capture with the statement cut from the batch.
-- Offsets count UTF-16 bytes; substring here counts code points, which is the
-- same for text inside the Basic Multilingual Plane.
WITH r AS (SELECT * FROM activity_snap WHERE request_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instance_name, collected_at
                               ORDER BY cpu_time DESC NULLS LAST, session_id, request_id) AS rn
  FROM r
),
d AS (SELECT DISTINCT instance_name, collected_at, database_id, name FROM database_snap)
SELECT x.instance_name, timezone('UTC', x.collected_at) AS collected_at, x.session_id, x.request_id,
       x.login_name, x.host_name, x.program_name, x.session_database_id AS database_id,
       d.name AS database_name, x.request_status AS status, x.command, x.cpu_time,
       x.total_elapsed_time, x.reads, x.writes, x.logical_reads, x.wait_type, x.wait_time,
       x.wait_resource, x.blocking_session_id,
       CASE WHEN x.batch_text IS NULL THEN NULL ELSE
         substring(x.batch_text, CAST(trunc(x.statement_start_offset / 2) AS BIGINT) + 1,
                   greatest(CAST(trunc(((CASE WHEN x.statement_end_offset = -1 THEN 2 * length(x.batch_text)
                                              ELSE x.statement_end_offset END)
                                        - x.statement_start_offset) / 2) AS BIGINT) + 1, 0))
       END AS stmt_text
FROM ranked x
LEFT JOIN d ON d.instance_name = x.instance_name AND d.collected_at = x.collected_at
           AND d.database_id = x.session_database_id
WHERE x.rn <= 50
