SELECT area_name, arg_min(description, id) AS description, arg_min(sort_order, id) AS sort_order
FROM process_areas GROUP BY area_name
