WITH RECURSIVE sweeps AS (
    SELECT 0 AS sweep, series_id, season, race_id, driver, ln(mean_lap_s) AS y, 0::DOUBLE AS effect
    FROM driver_pace_profile
    JOIN races USING (race_id)
    WHERE session_type = 'R' AND mean_lap_s > 0
    UNION ALL
    SELECT sweep + 1, series_id, season, race_id, driver, y,
           avg(y - race_level) OVER (PARTITION BY series_id, season, driver)
    FROM (SELECT *, avg(y - effect) OVER (PARTITION BY race_id) AS race_level
          FROM sweeps WHERE sweep < 10)
)
SELECT series_id, season, driver, count(*) AS n_races, exp(avg(effect)) AS pace_ratio
FROM sweeps
WHERE sweep = 10
GROUP BY series_id, season, driver
