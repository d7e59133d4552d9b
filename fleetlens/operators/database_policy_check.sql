-- Whether each database creates and updates statistics by itself; a missing or null fact fails.
SELECT f.instance_name, timezone('UTC', f.collected_at) AS collected_at, f.database_id, any_value(d.name) AS database_name,
       'AutoStatistics' AS policy,
       coalesce(bool_and(f.value = '1') FILTER (f.name = 'AutoCreateStatisticsEnabled'), false)
       AND coalesce(bool_and(f.value = '1') FILTER (f.name = 'AutoUpdateStatisticsEnabled'), false) AS passed
FROM catalog_snap f LEFT JOIN database_snap d USING (instance_name, collected_at, database_id)
WHERE f.kind = 'policy_facts' AND f.database_id IS NOT NULL
GROUP BY f.instance_name, f.collected_at, f.database_id
