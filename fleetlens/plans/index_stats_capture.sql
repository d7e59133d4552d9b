-- The index history after appending the same captures twice: each capture once.
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, database_name, object_name, index_name,
       avg_fragmentation_in_percent AS avg_fragmentation_percent, page_count
FROM index_snap WHERE object_type = 'U'
