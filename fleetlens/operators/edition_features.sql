-- Edition-specific features in use, per database.
SELECT c.instance_name, timezone('UTC', c.collected_at) AS collected_at, c.database_id, d.name AS database_name,
       c.name AS feature_name, c.feature_id
FROM catalog_snap c LEFT JOIN database_snap d USING (instance_name, collected_at, database_id)
WHERE c.kind = 'sku_features'
