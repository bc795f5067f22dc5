WITH mentions AS (
    SELECT race_id, name, min(place) AS place, count(*) - 1 AS n_repeats,
           name IN ('quali_s', 'quali_sq', 'wet_quali_s', 'wet_quali_sq', 'sector1_s', 'sector2_s',
                    'sector3_s', 'sector_total_s', 'wet_factor', 'season_points', 'season_avg_s',
                    'clean_air_s', 'position_change', 'team_score', 'rain_prob', 'temp_c',
                    'won_last_year') AS is_known
    FROM (SELECT race_id, unnest(feature_names) AS name,
                 generate_subscripts(feature_names, 1) AS place
          FROM model_settings)
    WHERE name IS NOT NULL
    GROUP BY race_id, name
), by_race AS (
    SELECT race_id, count(*) FILTER (is_known) AS n_known, sum(n_repeats) AS n_repeats,
           to_json(list(name ORDER BY place) FILTER (NOT is_known))::VARCHAR AS unknown_features
    FROM mentions
    GROUP BY race_id
)
SELECT race_id, coalesce(n_known, 0)::INT AS n_features, unknown_features,
       coalesce(n_repeats, 0)::INT AS n_repeats,
       CASE WHEN fill_rule NOT IN ('zero', 'median') THEN 'unknown_fill_rule'
            WHEN n_features = 0 THEN 'no_known_feature'
            WHEN n_trees < 1 THEN 'bad_n_trees'
            WHEN max_depth < 1 THEN 'bad_max_depth'
            WHEN NOT isfinite(learning_rate) OR learning_rate <= 0 OR learning_rate > 1
            THEN 'bad_learning_rate'
            WHEN test_percent NOT BETWEEN 1 AND 99 THEN 'bad_test_percent'
            WHEN len(monotone_signs) <> len(feature_names)
              OR len([s FOR s IN monotone_signs IF s IN (-1, 0, 1)]) <> len(feature_names)
            THEN 'bad_monotone_signs' END AS fault
FROM model_settings
LEFT JOIN by_race USING (race_id)
