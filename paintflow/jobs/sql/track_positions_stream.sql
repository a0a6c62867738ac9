SELECT * FROM @track_positions_batch@
