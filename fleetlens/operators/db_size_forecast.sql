-- The size each database reaches 90 days after the newest sample if it keeps its trend.
WITH s AS (
  SELECT DISTINCT *, collected_on - (SELECT max(collected_on) FROM db_size_obs) AS x
  FROM db_size_obs WHERE data_size_mb IS NOT NULL
)
SELECT instance_name, database_name, count(*) AS samples, max_by(data_size_mb, collected_on) AS latest_size_mb,
       CASE WHEN count(*) > 1 THEN round(regr_slope(data_size_mb::DOUBLE, x), 4) END AS mb_per_day,
       CASE WHEN count(*) > 1 THEN round(greatest(0, regr_intercept(data_size_mb::DOUBLE, x)
                                                     + 90 * regr_slope(data_size_mb::DOUBLE, x)), 2) END AS forecast_mb
FROM s GROUP BY instance_name, database_name
