-- Error-log entries newest first: a line starting with a timestamp and a blank
-- opens an entry; later lines without one continue it after a newline.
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
)
SELECT instance_name, file_path, entry AS line_no, max(stamp) AS log_date, max(source) AS log_source,
       string_agg(piece, chr(10) ORDER BY line_no) AS message
FROM p GROUP BY instance_name, file_path, entry
ORDER BY log_date DESC NULLS LAST, file_path, line_no
