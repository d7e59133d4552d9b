-- The 10 most recent database-snapshot rows per instance, ties by database id.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY instance_name ORDER BY collected_at DESC, database_id) AS rn
  FROM database_snap
)
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, database_id, name, compatibility_level,
       state, state_desc, recovery_model_desc, user_access_desc
FROM r WHERE rn <= 10
