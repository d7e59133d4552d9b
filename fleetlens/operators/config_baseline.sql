-- Every server setting with its running and configured value.
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, lower(name) AS name, value_in_use, value, description
FROM catalog_snap WHERE kind = 'configurations'
