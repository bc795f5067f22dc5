SELECT entry_id, e.race_id, e.driver, count(finish_place - grid_place) AS n_races,
       avg(finish_place - grid_place) AS position_change
FROM (SELECT * FROM resolve_entrants JOIN races USING (race_id)) e
LEFT JOIN (SELECT * FROM race_results JOIN races USING (race_id)) past
  ON past.series_id = e.series_id AND past.event_name = e.event_name AND past.driver = e.driver
 AND past.season < e.season
GROUP BY entry_id, e.race_id, e.driver
