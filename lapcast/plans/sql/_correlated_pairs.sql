-- Each entry's two values for every ordered pair of the correlated columns.
WITH cells AS (
    SELECT entry_id, race_id, name, raw
    FROM entrant_features UNPIVOT INCLUDE NULLS (raw FOR name IN (
        wet_quali_sq, rain_prob, temp_c, team_score, won_last_year, season_avg_s,
        sector_total_s, label_s))
)
SELECT race_id, a.name AS col_a, b.name AS col_b,
       CASE WHEN b.raw IS NOT NULL THEN a.raw END AS x,
       CASE WHEN a.raw IS NOT NULL THEN b.raw END AS y
FROM cells a
JOIN cells b USING (entry_id, race_id)
