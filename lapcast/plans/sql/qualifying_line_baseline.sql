WITH lines AS (
    SELECT race_id, count(*) AS n_fit, avg(quali_s) AS mean_x, avg(label_s) AS mean_y,
           if(min(quali_s) < max(quali_s), regr_slope(label_s, quali_s), 0) AS slope
    FROM entrant_features
    WHERE quali_s IS NOT NULL AND label_s IS NOT NULL
    GROUP BY race_id
), scored AS (
    SELECT entry_id, race_id, driver, quali_s, label_s, n_fit, slope,
           mean_y + slope * (quali_s - mean_x) AS predicted_s,
           if(abs(label_s - predicted_s) < 1e-5, 0, label_s - predicted_s) AS residual_s
    FROM entrant_features
    JOIN lines USING (race_id)
    WHERE quali_s IS NOT NULL
)
SELECT * EXCLUDE (slope), avg(abs(residual_s)) OVER (PARTITION BY race_id) AS mae_s,
       (row_number() OVER (PARTITION BY race_id
                           ORDER BY if(slope < -1e-9, -quali_s, quali_s), entry_id))::INT
           AS position
FROM scored
