SELECT DISTINCT * FROM station_passes
