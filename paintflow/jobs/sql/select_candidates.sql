SELECT history_id, true AS is_new
FROM (SELECT history_id FROM inspections WHERE history_id > 0 ORDER BY history_id LIMIT 2000)
