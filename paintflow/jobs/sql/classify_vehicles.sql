WITH pins AS (
    SELECT composite_pin_no, min(project_vehicle_no) AS project_vehicle_no
    FROM project_orders WHERE composite_pin_no IS NOT NULL AND composite_pin_no <> ''
    GROUP BY composite_pin_no
), p AS (
    SELECT id, NULLIF(trim(vehicle_id, ' '), '') AS vid FROM rb_positions
), c AS (
    SELECT p.*, pins.project_vehicle_no AS pvn,
           CASE WHEN pins.project_vehicle_no IS NOT NULL THEN 'project_vehicle'
                WHEN starts_with(p.vid, '782026') THEN 'product_vehicle'
                ELSE 'abnormal_vehicle' END AS entity_type
    FROM p LEFT JOIN pins ON pins.composite_pin_no = substr(p.vid, 1, 13)
)
SELECT id AS position_id, vid AS vehicle_id, pvn AS project_vehicle_no, entity_type,
       CASE WHEN entity_type = 'abnormal_vehicle' THEN
            CASE WHEN vid = '--------------' THEN 'empty_vehicle_id_with_carrier'
                 WHEN vid IS NULL THEN 'blank_vehicle_id_with_carrier'
                 ELSE 'non_product_prefix' END END AS abnormal_type
FROM c
