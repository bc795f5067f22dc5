WITH newest AS (
    SELECT race_id, first(fetch_id ORDER BY fetched_at DESC, fetch_id DESC) AS fetch_id
    FROM forecasts
    GROUP BY race_id
)
SELECT race_id, fetch_id, coalesce(u.rain_prob, 0) AS rain_prob, coalesce(u.temp_c, 20) AS temp_c,
       u.rain_prob IS NULL AS is_default, coalesce(u.rain_prob, 0) >= 0.75 AS is_wet
FROM races
LEFT JOIN newest USING (race_id)
LEFT JOIN _usable_fetches u USING (fetch_id)
