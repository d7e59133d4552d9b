-- The 50 most recently collected backup-state rows.
SELECT id, instance_name, timezone('UTC', collected_at) AS collected_at, database_name,
       timezone('UTC', last_full) AS last_full, timezone('UTC', last_diff) AS last_diff,
       timezone('UTC', last_log) AS last_log, recovery_model, is_stale
FROM backup_obs
ORDER BY collected_at DESC, instance_name, database_name NULLS FIRST, id
LIMIT 50
