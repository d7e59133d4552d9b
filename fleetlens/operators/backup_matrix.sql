-- Backup state of every database at every capture, all history.
SELECT instance_name, database_name, timezone('UTC', last_full) AS last_full,
       timezone('UTC', last_diff) AS last_diff, timezone('UTC', last_log) AS last_log,
       recovery_model, is_stale, timezone('UTC', collected_at) AS collected_at
FROM backup_obs
