WITH lateness AS (
    SELECT race_id, session_type, driver,
           count(*) FILTER (epoch_us(received_at) - epoch_us(ended_at) > 86400000000) AS n_late
    FROM _complete_laps
    GROUP BY ALL
)
SELECT race_id, session_type, driver, n_laps, n_late, mean_lap_s, sector1_s, sector2_s, sector3_s,
       CASE n_late WHEN 0 THEN 'unchanged' WHEN n_laps THEN 'inserted' ELSE 'updated' END
           AS merge_action
FROM driver_pace_profile
JOIN lateness USING (race_id, session_type, driver)
