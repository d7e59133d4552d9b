-- The 50 largest memory consumers of each capture.
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, type AS clerk_name, name, memory_node_id, pages_kb
FROM catalog_snap WHERE kind = 'memory_clerks'
QUALIFY row_number() OVER (PARTITION BY instance_name, collected_at
    ORDER BY pages_kb DESC NULLS LAST, type NULLS FIRST, name NULLS FIRST, memory_node_id NULLS FIRST) <= 50
