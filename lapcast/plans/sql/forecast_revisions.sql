SELECT fetch_id, race_id, (row_number() OVER in_order)::INT AS revision_no, rain_prob, temp_c,
       lag(rain_prob) OVER in_order AS previous_rain_prob, rain_prob >= 0.75 AS is_wet,
       coalesce((rain_prob >= 0.75) <> (lag(rain_prob) OVER in_order >= 0.75), false) AS flipped
FROM forecasts
JOIN _usable_fetches USING (fetch_id)
WINDOW in_order AS (PARTITION BY race_id ORDER BY fetched_at, fetch_id)
