SELECT * FROM @rebuild_carbody_registry@
