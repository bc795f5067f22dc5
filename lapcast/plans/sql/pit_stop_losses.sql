SELECT race_id, driver,
       row_number() OVER (PARTITION BY race_id, driver ORDER BY run)::INT AS stop_no,
       min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS n_laps, normal_lap_s,
       CASE WHEN count(*) >= 2 AND bool_and(is_green)
            THEN round(sum(lap_ms) / 1000 - count(*) * normal_lap_s, 6) END AS loss_s
FROM (SELECT *, median(normal_s) OVER (PARTITION BY race_id, driver) AS normal_lap_s
      FROM _lap_runs)
WHERE in_pits
GROUP BY race_id, driver, run, normal_lap_s
