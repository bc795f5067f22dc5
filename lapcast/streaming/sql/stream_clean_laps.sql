SELECT DISTINCT * FROM clean_laps
