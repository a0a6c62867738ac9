SELECT plc,
       CAST(row_number() OVER (PARTITION BY plc_key ORDER BY file_id, plc_index, device_index) - 1 AS INTEGER) AS device_index,
       id, type, tag, rb_index, remark, process_area, carrier_type,
       COALESCE(data_skid_no, tag_skid_no, tag_carrier_id) AS tag_carrier_id
FROM @read_devices@
