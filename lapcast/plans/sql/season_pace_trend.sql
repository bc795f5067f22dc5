WITH paced AS (
    SELECT race_id, driver, series_id, s.season, s.round_no, mean_lap_s,
           mean_lap_s / nullif(median(mean_lap_s) OVER (PARTITION BY race_id), 0) AS pace_ratio
    FROM driver_pace_profile
    JOIN sessions s USING (race_id, session_type)
    JOIN races USING (race_id)
    WHERE session_type = 'R' AND s.round_no IS NOT NULL
)
SELECT *, avg(mean_lap_s) OVER (in_order ROWS UNBOUNDED PRECEDING) AS season_avg_s,
       avg(pace_ratio) OVER (in_order ROWS 2 PRECEDING) AS recent_form
FROM paced
WINDOW in_order AS (PARTITION BY series_id, season, driver ORDER BY round_no, race_id)
