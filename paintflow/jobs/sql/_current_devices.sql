SELECT d.*
FROM @read_devices@ d
JOIN (SELECT plc_key, max(file_id) AS latest FROM @read_devices@ GROUP BY plc_key) l
  ON l.plc_key = d.plc_key AND l.latest = d.file_id
