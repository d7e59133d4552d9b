-- The database snapshot history after appending the same captures twice: each capture once.
SELECT DISTINCT instance_name, timezone('UTC', collected_at) AS collected_at, database_id, name,
       compatibility_level, state, state_desc, recovery_model_desc, user_access_desc
FROM database_snap
