SELECT area_name AS key, description AS name, sort_order FROM process_areas
