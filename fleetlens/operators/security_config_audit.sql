-- Running values of the seven settings that matter for security.
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, lower(name) AS name, value_in_use, description
FROM catalog_snap
WHERE kind = 'configurations' AND lower(name) IN (
    'remote admin connections', 'xp_cmdshell', 'clr enabled', 'ad hoc distributed queries',
    'optimize for ad hoc workloads', 'cost threshold for parallelism', 'max degree of parallelism')
