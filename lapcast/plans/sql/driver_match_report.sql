WITH mentions AS (
    SELECT race_id, driver, true AS entered FROM resolve_entrants WHERE driver IS NOT NULL
    UNION ALL
    SELECT race_id, driver, false FROM _complete_laps WHERE session_type = 'R'
)
SELECT m.race_id, m.driver, count(*) FILTER (entered) AS n_entries,
       count(*) FILTER (NOT entered) AS n_laps,
       CASE WHEN bool_and(entered) THEN 'no_history' WHEN bool_or(entered) THEN 'matched'
            ELSE 'not_entered' END AS status,
       count(a.driver) > 0 AS has_attrs
FROM mentions m
LEFT JOIN driver_attrs a ON a.race_id = m.race_id AND a.driver = m.driver
GROUP BY m.race_id, m.driver
