-- Online user databases (id over 4, state 0) at each capture.
SELECT DISTINCT instance_name, timezone('UTC', collected_at) AS collected_at, database_id, name
FROM database_snap WHERE database_id > 4 AND state = 0
