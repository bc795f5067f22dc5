SELECT entry_id, e.race_id, e.driver, count(mean_lap_s) AS n_sessions,
       sum(mean_lap_s * pow(0.5, e.season - past.season)) / sum(pow(0.5, e.season - past.season))
           AS weighted_lap_s
FROM (SELECT * FROM resolve_entrants JOIN races USING (race_id)) e
LEFT JOIN (SELECT * FROM driver_pace_profile JOIN races USING (race_id)
           WHERE session_type = 'R') past
  ON past.series_id = e.series_id AND past.event_name = e.event_name AND past.driver = e.driver
 AND past.season <= e.season
GROUP BY entry_id, e.race_id, e.driver
