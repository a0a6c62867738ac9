SELECT * FROM @attach_model_attributes@
WHERE history_id >= (SELECT min(history_id) FROM (SELECT history_id FROM inspections ORDER BY history_id DESC LIMIT 60000))
