-- Principals that people and programs log in with.
SELECT instance_name, timezone('UTC', collected_at) AS collected_at, name, type, type_desc, is_disabled,
       timezone('UTC', create_date) AS create_date, timezone('UTC', modify_date) AS modify_date, default_database_name
FROM catalog_snap WHERE kind = 'principals' AND type IN ('S', 'U', 'G')
