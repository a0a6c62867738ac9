SELECT file_id, plc_index, device_index, plc, id, type, tag, rb_index,
       '' AS remark, '待填充' AS process_area, 'Topcoat Skid' AS carrier_type,
       COALESCE(data_skid_no, tag_skid_no, tag_carrier_id) AS tag_carrier_id
FROM @read_devices@
