SELECT entry_id, race_id, driver, team, quali_s, quali_s * quali_s AS quali_sq, wet_quali_s,
       wet_quali_s * wet_quali_s AS wet_quali_sq, sector1_s, sector2_s, sector3_s, sector_total_s,
       wet_factor, season_points, season_avg_s, clean_air_s, position_change, team_score,
       rain_prob, temp_c, won_last_year, mean_lap_s AS label_s
FROM _entrant_lookups
LEFT JOIN (SELECT * FROM driver_pace_profile WHERE session_type = 'R') USING (race_id, driver)
