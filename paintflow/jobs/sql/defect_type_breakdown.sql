WITH f AS (
    SELECT i.model, d.station, d.part, d.defect, d.history_id, d.diameter
    FROM inspection_defects d JOIN inspections i ON i.history_id = d.history_id
    WHERE d.diameter > 0
), g AS (
    SELECT model, station, part, defect, count(*) AS findings, count(DISTINCT history_id) AS inspections,
           avg(diameter) AS mean_diameter
    FROM f GROUP BY 1, 2, 3, 4
)
SELECT model, station, part, defect, findings, inspections, mean_diameter,
       findings / sum(findings) OVER (PARTITION BY model, station) AS share
FROM g
