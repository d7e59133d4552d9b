-- Last arrival and longest silence of each instance's four feeds, up to the newest time of any.
WITH seen AS (
  SELECT DISTINCT instance_name, 'backup' AS feed, timezone('UTC', collected_at) AS t FROM backup_obs
  UNION SELECT instance_name, 'job', timezone('UTC', collected_at) FROM job_obs
  UNION SELECT instance_name, 'size', collected_on::TIMESTAMP FROM db_size_obs
  UNION SELECT instance_name, 'snapshot', timezone('UTC', collected_at) FROM database_snap
),
gaps AS (
  SELECT *, epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY instance_name, feed ORDER BY t)) AS gap FROM seen
),
every AS (
  SELECT i.instance_name, f.feed
  FROM (SELECT DISTINCT instance_name FROM seen) i, (VALUES ('backup'), ('job'), ('size'), ('snapshot')) f(feed)
)
SELECT e.instance_name, e.feed, count(g.t) AS captures, min(g.t) AS first_seen, max(g.t) AS last_seen,
       ((SELECT max(epoch_us(t)) FROM seen) - max(epoch_us(g.t))) / 3600000000.0 AS silent_hours,
       max(g.gap) / 3600000000.0 AS longest_gap_hours
FROM every e LEFT JOIN gaps g ON g.instance_name = e.instance_name AND g.feed = e.feed
GROUP BY e.instance_name, e.feed
