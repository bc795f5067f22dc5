SELECT race_id, n_fetches, fetch_id, rain_prob, temp_c, is_default
FROM race_weather
JOIN (SELECT race_id, count(*) AS n_fetches FROM forecasts GROUP BY race_id) USING (race_id)
