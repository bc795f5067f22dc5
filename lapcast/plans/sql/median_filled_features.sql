SELECT entry_id, race_id, driver,
       coalesce(f.quali_s, median(f.quali_s) OVER race, 0) AS quali_s,
       coalesce(f.team_score, median(f.team_score) OVER race, 0) AS team_score,
       coalesce(f.clean_air_s, median(f.clean_air_s) OVER race, 0) AS clean_air_s,
       coalesce(f.position_change, median(f.position_change) OVER race, 0) AS position_change,
       label_s,
       (f.quali_s IS NULL)::INT + (f.team_score IS NULL)::INT + (f.clean_air_s IS NULL)::INT
           + (f.position_change IS NULL)::INT AS n_filled
FROM entrant_features f
WHERE label_s IS NOT NULL
WINDOW race AS (PARTITION BY race_id)
