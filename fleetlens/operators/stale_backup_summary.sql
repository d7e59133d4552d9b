-- Every database ever seen stale, with four independent maxima over its stale rows.
SELECT instance_name, database_name,
       max(timezone('UTC', collected_at)) AS last_checked,
       max(timezone('UTC', last_full)) AS last_full,
       max(timezone('UTC', last_log)) AS last_log,
       max(recovery_model COLLATE "binary") AS recovery_model
FROM backup_obs WHERE is_stale
GROUP BY instance_name, database_name
