-- Each entry with everything that is looked up for it, apart from last year's laps.
SELECT entry_id, race_id, driver, team, quali_s, season_points, team_score,
       CASE WHEN isfinite(wet_factor) THEN wet_factor END AS wet_factor,
       CASE WHEN isfinite(season_avg_s) THEN season_avg_s END AS season_avg_s,
       CASE WHEN isfinite(clean_air_s) THEN clean_air_s END AS clean_air_s,
       CASE WHEN isfinite(position_change) THEN position_change END AS position_change,
       coalesce(w.rain_prob, 0) AS rain_prob, coalesce(temp_c, 20) AS temp_c,
       CASE WHEN coalesce(w.rain_prob, 0) < 0.75 THEN quali_s
            WHEN isfinite(wet_factor) THEN quali_s * wet_factor END AS wet_quali_s,
       CASE WHEN driver = last_winner THEN 1 ELSE 0 END AS won_last_year
FROM resolve_entrants
LEFT JOIN driver_attrs USING (race_id, driver)
LEFT JOIN team_scores USING (race_id, team)
LEFT JOIN race_weather w USING (race_id)
LEFT JOIN races USING (race_id)
