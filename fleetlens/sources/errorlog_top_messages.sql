-- Each instance's 20 most frequent error-log messages (first line, exact text) in the 7 days
-- before the report time, the UTC midnight after the newest entry.
WITH l AS (
  SELECT instance_name, file_path, line_no, regexp_replace(line, '\r\z', '') AS text FROM errorlog_raw
),
s AS (
  SELECT *, regexp_matches(text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2}[ \t]') AS is_start FROM l
),
e AS (
  SELECT *, max(CASE WHEN is_start THEN line_no END) OVER (
              PARTITION BY instance_name, file_path ORDER BY line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS entry
  FROM s
),
p AS (
  SELECT instance_name, file_path, entry, line_no,
         CASE WHEN is_start THEN regexp_extract(text,
              '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2})[ \t]+([^ \t]*)[ \t]*(.*)$', 3)
              ELSE text END AS piece,
         CASE WHEN line_no = entry THEN try_cast(left(text, 22) AS TIMESTAMP) END AS stamp,
         CASE WHEN line_no = entry THEN regexp_extract(text,
              '(?s)^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{2})[ \t]+([^ \t]*)[ \t]*(.*)$', 2) END AS source
  FROM e WHERE entry IS NOT NULL
),
entries AS (
  SELECT instance_name, file_path, entry AS line_no, max(stamp) AS log_date, max(source) AS log_source,
         string_agg(piece, chr(10) ORDER BY line_no) AS message
  FROM p GROUP BY instance_name, file_path, entry
),
report_time AS (SELECT CAST(CAST(max(log_date) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS t FROM entries),
groups AS (
  SELECT instance_name, split_part(message, chr(10), 1) AS message, count(*) AS n_entries,
         min(log_date) AS first_seen, max(log_date) AS last_seen,
         arg_max(log_source, (log_date, file_path, line_no)) AS last_source
  FROM entries, report_time
  WHERE log_date >= report_time.t - INTERVAL 7 DAY AND log_date < report_time.t
  GROUP BY instance_name, split_part(message, chr(10), 1)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instance_name
                               ORDER BY n_entries DESC, last_seen DESC, message) AS rn
  FROM groups
)
SELECT instance_name, message, n_entries, first_seen, last_seen, last_source FROM ranked WHERE rn <= 20
