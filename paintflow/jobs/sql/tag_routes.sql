WITH n AS (
    SELECT *,
           '.' || CASE WHEN strpos(tag, '.') > 0 THEN substr(tag, strpos(tag, '.') + 1) ELSE tag END AS ntag,
           NULLIF(COALESCE(data_skid_no, tag_skid_no, tag_carrier_id), '') AS ctag
    FROM @_current_devices@
), body AS (
    SELECT DISTINCT ntag AS route_tag, 'body' AS kind, ntag AS body_tag FROM n WHERE tag IS NOT NULL
), car AS (
    SELECT '.' || CASE WHEN strpos(ctag, '.') > 0 THEN substr(ctag, strpos(ctag, '.') + 1) ELSE ctag END AS route_tag,
           ntag, file_id, plc_index, device_index
    FROM n WHERE ctag IS NOT NULL
), last_car AS (
    SELECT route_tag, 'carrier' AS kind, ntag AS body_tag
    FROM (SELECT *, row_number() OVER (PARTITION BY route_tag ORDER BY file_id DESC, plc_index DESC, device_index DESC) AS rn FROM car)
    WHERE rn = 1
)
SELECT * FROM body UNION ALL SELECT * FROM last_car
