-- The fetches that give their race real weather instead of the defaults.
WITH first_stops AS (
    SELECT s.*, forecast_time
    FROM forecast_slots s
    JOIN races USING (race_id)
    WHERE dt_txt IS NULL OR dt_txt = forecast_time
    QUALIFY slot_no = min(slot_no) OVER (PARTITION BY fetch_id)
)
SELECT fetch_id, rain_prob, temp_c
FROM first_stops
WHERE dt_txt = forecast_time AND rain_prob IS NOT NULL AND temp_c IS NOT NULL
