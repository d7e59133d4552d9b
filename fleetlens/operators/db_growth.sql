-- Growth of each database over the 30 days before the report time: the sum of
-- consecutive size differences, NULL pairs adding 0.  Report time: the UTC
-- midnight after the newest sample date.
WITH p AS (SELECT max(collected_on) + 1 AS d FROM db_size_obs),
kept AS (
  SELECT DISTINCT s.* FROM db_size_obs s, p
  WHERE s.collected_on BETWEEN p.d - 30 AND p.d
),
steps AS (
  SELECT instance_name, database_name,
         coalesce(data_size_mb - lag(data_size_mb) OVER (
           PARTITION BY instance_name, database_name ORDER BY collected_on), 0) AS step
  FROM kept
)
SELECT instance_name, database_name, CAST(sum(step) AS DECIMAL(28,2)) AS growth_mb_30d
FROM steps GROUP BY instance_name, database_name
