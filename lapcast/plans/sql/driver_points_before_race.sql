SELECT entry_id, e.race_id, e.driver, count(past.race_id) AS n_starts,
       coalesce(sum(points), 0)::BIGINT AS season_points,
       (rank() OVER (PARTITION BY e.race_id ORDER BY coalesce(sum(points), 0) DESC))::INT
           AS standing
FROM (SELECT * FROM resolve_entrants JOIN races USING (race_id)) e
LEFT JOIN (SELECT * FROM race_results JOIN races USING (race_id)) past
  ON past.series_id = e.series_id AND past.season = e.season AND past.driver = e.driver
 AND past.round_no < e.round_no
GROUP BY entry_id, e.race_id, e.driver
