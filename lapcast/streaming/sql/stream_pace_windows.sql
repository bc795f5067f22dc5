SELECT race_id, session_type,
       time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(ended_at))) AS window_start,
       count(*) AS n_laps, avg(lap_ms) / 1000 AS mean_lap_s, min(lap_ms) / 1000 AS best_lap_s,
       count(*) FILTER (epoch_us(received_at) - epoch_us(ended_at) > 300000000) AS n_late
FROM laps
WHERE ended_at IS NOT NULL AND lap_ms IS NOT NULL
GROUP BY ALL
