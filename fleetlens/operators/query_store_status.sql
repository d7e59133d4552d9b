-- Query-history state of every user database at every capture; NULL where there is none.
SELECT d.instance_name, timezone('UTC', d.collected_at) AS collected_at, d.name AS db_name,
       o.actual_state_desc, o.desired_state_desc, o.readonly_reason
FROM database_snap d
LEFT JOIN querystore_options o ON o.instance_name = d.instance_name AND o.collected_at = d.collected_at AND o.database_id = d.database_id
WHERE d.database_id > 4
