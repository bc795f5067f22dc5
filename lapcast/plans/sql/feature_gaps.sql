WITH cells AS (
    SELECT race_id, feature, raw
    FROM entrant_features UNPIVOT INCLUDE NULLS (raw FOR feature IN (
        quali_s, wet_quali_s, sector_total_s, wet_factor, season_points, season_avg_s,
        clean_air_s, position_change, team_score))
)
SELECT season, feature, count(*) AS n_entries, count(*) - count(raw) AS n_missing,
       (count(*) - count(raw)) / count(*) AS missing_share,
       count(DISTINCT race_id) - count(DISTINCT race_id) FILTER (raw IS NOT NULL) AS n_races_without
FROM cells
JOIN races USING (race_id)
GROUP BY season, feature
