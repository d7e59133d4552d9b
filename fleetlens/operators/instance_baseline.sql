-- One typed row of server properties per capture.
SELECT instance_name, timezone('UTC', collected_at) AS collected_at,
       max(value) FILTER (property = 'ServerName') AS server_name,
       max(value) FILTER (property = 'ProductVersion') AS product_version,
       max(value) FILTER (property = 'ProductLevel') AS product_level,
       max(value) FILTER (property = 'Edition') AS edition,
       TRY_CAST(max(value) FILTER (property = 'EngineEdition') AS INTEGER) AS engine_edition,
       max(value) FILTER (property = 'ComputerNamePhysicalNetBIOS') AS node_name,
       lower(trim(max(value) FILTER (property = 'IsClustered'))) IN ('1', 'true') AS is_clustered,
       max(value) FILTER (property = 'MachineName') AS machine_name,
       max(value) FILTER (property = 'InstanceDefaultDataPath') AS default_data_path,
       max(value) FILTER (property = 'InstanceDefaultLogPath') AS default_log_path
FROM server_properties
WHERE property IN ('ServerName', 'ProductVersion', 'ProductLevel', 'Edition', 'EngineEdition',
                   'ComputerNamePhysicalNetBIOS', 'IsClustered', 'MachineName', 'InstanceDefaultDataPath', 'InstanceDefaultLogPath')
GROUP BY instance_name, collected_at
