WITH numbered AS (
    SELECT race_id,
           row_number() OVER (PARTITION BY race_id ORDER BY min(quali_s), driver) AS foretold,
           row_number() OVER (PARTITION BY race_id ORDER BY finish_place, driver) AS actual
    FROM resolve_entrants
    JOIN race_results USING (race_id, driver)
    WHERE quali_s IS NOT NULL AND finish_place IS NOT NULL
    GROUP BY race_id, driver, finish_place
)
SELECT race_id, count(*) AS n_drivers, bool_or(foretold = 1 AND actual = 1) AS winner_hit,
       (count(*) FILTER (foretold <= 3 AND actual <= 3))::INT AS podium_hits,
       avg(abs(foretold - actual)) AS mean_place_error,
       CASE WHEN count(*) = 1 THEN NULL WHEN abs(corr(foretold, actual)) < 1e-9 THEN 0
            ELSE corr(foretold, actual) END AS rank_correlation
FROM numbered
GROUP BY race_id
