WITH kept AS (
    SELECT *, quali_s * quali_s AS quali_sq, wet_quali_s * wet_quali_s AS wet_quali_sq
    FROM _entrant_lookups
    JOIN model_settings USING (race_id)
    LEFT JOIN driver_pace_profile USING (race_id, session_type, driver)
    WHERE fill_rule IN ('zero', 'median') AND (mean_lap_s IS NOT NULL OR NOT history_only)
), cells AS (
    SELECT *
    FROM kept UNPIVOT INCLUDE NULLS (raw FOR feature IN (
        quali_s, quali_sq, wet_quali_s, wet_quali_sq, sector1_s, sector2_s, sector3_s,
        sector_total_s, wet_factor, season_points, season_avg_s, clean_air_s, position_change,
        team_score, rain_prob, temp_c, won_last_year))
)
SELECT entry_id, feature, race_id,
       (row_number() OVER (PARTITION BY entry_id
                           ORDER BY list_position(feature_names, feature)))::INT AS feature_no,
       coalesce(raw, median(raw) FILTER (fill_rule = 'median')
                     OVER (PARTITION BY race_id, feature), 0) AS feature_value,
       raw IS NULL AS was_filled, mean_lap_s AS label_s
FROM cells
WHERE list_contains(feature_names, feature)
