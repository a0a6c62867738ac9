WITH e AS (
    SELECT file_id, unnest(generate_series(1, len(config))) AS i, config FROM device_files
), f AS (
    SELECT file_id, i - 1 AS plc_index, config[i] AS entry FROM e
), g AS (
    SELECT file_id, plc_index, entry.plc AS plc_key, unnest(generate_series(1, len(entry.devices))) AS j, entry FROM f
), d AS (
    SELECT file_id, plc_key, plc_index, j - 1 AS device_index, entry.devices[j] AS dv FROM g
)
SELECT file_id, plc_key, CAST(plc_index AS INTEGER) AS plc_index, CAST(device_index AS INTEGER) AS device_index,
       COALESCE(dv.plc, plc_key) AS plc,
       COALESCE(dv.id, '') AS id,
       COALESCE(dv.type, 'advise') AS type,
       COALESCE(dv.tag, '') AS tag,
       COALESCE(dv.RBindex, '') AS rb_index,
       COALESCE(dv.remark, '') AS remark,
       COALESCE(dv.process_area, '') AS process_area,
       COALESCE(dv.carrier_type, '') AS carrier_type,
       dv.tag_carrier_id AS tag_carrier_id,
       dv.DataSkidNo AS data_skid_no,
       dv.tagSkidNo AS tag_skid_no
FROM d
