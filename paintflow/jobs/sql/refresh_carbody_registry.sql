SELECT r.*, @_as_of@ AS etl_loaded_at FROM @rebuild_carbody_registry@ r
