SELECT race_id, driver,
       row_number() OVER (PARTITION BY race_id, driver ORDER BY run)::INT AS stint_no,
       min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS n_laps,
       count(normal_s) AS n_used, avg(normal_s) AS mean_lap_s,
       CASE WHEN count(DISTINCT lap_number) FILTER (normal_s IS NOT NULL) < 2 THEN NULL
            WHEN abs(regr_slope(normal_s, lap_number)) < 1e-9 THEN 0
            ELSE regr_slope(normal_s, lap_number) END AS loss_s_per_lap
FROM _lap_runs
WHERE NOT in_pits
GROUP BY race_id, driver, run
