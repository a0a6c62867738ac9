SELECT area_name AS process_area_name, id AS source_area_id, description, sort_order, created_at, updated_at,
       @_as_of@ AS etl_loaded_at
FROM process_areas
