-- Each driver's distinct race laps. Neighbours that are all in or all out of the pits share a run.
SELECT *,
       row_number() OVER (PARTITION BY race_id, driver ORDER BY lap_number, lap_id)
       - row_number() OVER (PARTITION BY race_id, driver, in_pits ORDER BY lap_number, lap_id) AS run,
       CASE WHEN NOT pit_lap AND is_green AND lap_number > 1 THEN lap_ms / 1000 END AS normal_s
FROM (SELECT DISTINCT *, pit_lap IS TRUE AS in_pits,
             (track_status = 'clear' AND lap_ms > 0) IS TRUE AS is_green
      FROM laps WHERE session_type = 'R' AND driver IS NOT NULL)
