-- Periods in which each setting and property kept its value.
WITH v AS (
    SELECT instance_name, source, name, collected_at, max(value) AS value
    FROM (SELECT instance_name, 'setting' AS source, lower(name) AS name, collected_at, value_in_use AS value
          FROM catalog_snap WHERE kind = 'configurations'
          UNION ALL SELECT instance_name, 'property', lower(property), collected_at, value FROM server_properties)
    WHERE value <> 'unknown' GROUP BY ALL),
c AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY instance_name, source, name ORDER BY collected_at) AS changed FROM v),
p AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY instance_name, source, name ORDER BY collected_at) AS period FROM c),
g AS (
    SELECT instance_name, source, name, value, period, min(collected_at) AS a, max(collected_at) AS b, count(*) AS n FROM p GROUP BY ALL)
SELECT instance_name, source, name, value, lag(value) OVER w AS previous_value, timezone('UTC', a) AS first_seen,
       timezone('UTC', b) AS last_seen, n AS captures, lead(value) OVER w IS NULL AS is_current
FROM g WINDOW w AS (PARTITION BY instance_name, source, name ORDER BY period)
