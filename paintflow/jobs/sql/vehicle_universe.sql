WITH t AS (SELECT DISTINCT vehicle_id FROM @fct_vehicle_position_current@),
d AS (SELECT DISTINCT vehicle_id FROM @latest_defect_per_vehicle@),
c AS (SELECT DISTINCT vehicle_id FROM @rebuild_carbody_registry@),
u AS (SELECT vehicle_id FROM t UNION SELECT vehicle_id FROM d UNION SELECT vehicle_id FROM c)
SELECT u.vehicle_id,
       u.vehicle_id IN (SELECT vehicle_id FROM t) AS in_tracking,
       u.vehicle_id IN (SELECT vehicle_id FROM d) AS in_defects,
       u.vehicle_id IN (SELECT vehicle_id FROM c) AS in_registry
FROM u WHERE u.vehicle_id IS NOT NULL
