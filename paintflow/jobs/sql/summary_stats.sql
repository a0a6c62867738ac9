SELECT count(*) AS row_count, min(history_id) AS min_history_id, max(history_id) AS max_history_id,
       min(date_time) AS min_date_time, max(date_time) AS max_date_time
FROM @attach_model_attributes@
