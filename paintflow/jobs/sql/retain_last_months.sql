SELECT * FROM @attach_model_attributes@
WHERE date_time >= (SELECT max(date_time) FROM inspections) - INTERVAL 3 MONTH
