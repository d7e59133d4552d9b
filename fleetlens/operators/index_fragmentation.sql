-- Fragmentation of every user-table index, heaps included.
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, database_id, database_name, object_id,
       object_name, index_id, index_name, avg_fragmentation_in_percent, page_count
FROM index_snap WHERE object_type = 'U'
