-- Each server policy at each capture that has facts of the server; a missing or null fact fails.
WITH f AS (
    SELECT instance_name, collected_at,
           coalesce(bool_and(value = '1') FILTER (name = 'BackupCompressionDefault'), false) AS compressed,
           coalesce(bool_and(coalesce(TRY_CAST(value AS DOUBLE) >= 30, false)) FILTER (name = 'CostThresholdForParallelism'), false) AS costly
    FROM catalog_snap WHERE kind = 'policy_facts' AND database_id IS NULL GROUP BY ALL)
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, 'BackupCompressionDefault' AS policy, compressed AS passed FROM f
UNION ALL
SELECT instance_name, timezone('UTC', collected_at), 'CostThresholdForParallelism', costly FROM f
