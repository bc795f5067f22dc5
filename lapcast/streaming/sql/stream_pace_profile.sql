SELECT * FROM driver_pace_profile
