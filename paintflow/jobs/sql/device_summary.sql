SELECT file_id,
       CAST(COALESCE(list_sum(list_transform(config, lambda x: COALESCE(len(x.devices), 0))), 0) AS BIGINT) AS device_count,
       list_sort(list_distinct(list_transform(config, lambda x: x.plc))) AS plcs,
       metadata.totalDevices AS declared_total,
       COALESCE(metadata.totalDevices = COALESCE(list_sum(list_transform(config, lambda x: COALESCE(len(x.devices), 0))), 0), false) AS matches
FROM device_files
