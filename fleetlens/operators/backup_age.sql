-- Per database at its latest backup capture: hours since the last full, differential and
-- log backups, the recovery model trimmed and upper-cased, and a missing log backup under FULL recovery.
WITH latest AS (SELECT instance_name, database_name, max(collected_at) AS collected_at FROM backup_obs
                WHERE database_name IS NOT NULL GROUP BY instance_name, database_name),
rows AS (
  SELECT DISTINCT b.instance_name, b.collected_at, b.database_name, b.last_full, b.last_diff, b.last_log,
         upper(trim(b.recovery_model)) AS recovery_model, b.is_stale
  FROM backup_obs b JOIN latest l ON l.instance_name = b.instance_name AND l.database_name = b.database_name AND l.collected_at = b.collected_at
)
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, database_name, recovery_model,
       timezone('UTC', last_full) AS last_full,
       (epoch_us(collected_at) - epoch_us(last_full)) / 3600000000.0 AS last_full_age_hours,
       timezone('UTC', last_diff) AS last_diff,
       (epoch_us(collected_at) - epoch_us(last_diff)) / 3600000000.0 AS last_diff_age_hours,
       timezone('UTC', last_log) AS last_log,
       (epoch_us(collected_at) - epoch_us(last_log)) / 3600000000.0 AS last_log_age_hours,
       coalesce(recovery_model = 'FULL' AND last_log IS NULL, false) AS log_backup_missing, is_stale
FROM rows
