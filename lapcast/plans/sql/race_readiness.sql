WITH history AS (
    SELECT race_id, driver, count(*) AS n FROM _complete_laps WHERE session_type = 'R' GROUP BY ALL
), entered AS (
    SELECT race_id, count(*) AS n_entries, count(quali_s) AS n_timed, count(n) AS n_labelled
    FROM resolve_entrants
    LEFT JOIN history USING (race_id, driver)
    GROUP BY race_id
), counts AS (
    SELECT race_id, coalesce(n_entries, 0) AS n_entries, coalesce(n_timed, 0) AS n_timed,
           coalesce(n, 0)::BIGINT AS n_history_laps, coalesce(n_labelled, 0) AS n_labelled
    FROM races
    LEFT JOIN entered USING (race_id)
    LEFT JOIN (SELECT race_id, sum(n) AS n FROM history GROUP BY race_id) USING (race_id)
)
SELECT *, CASE WHEN n_entries = 0 THEN 'no_entries' WHEN n_history_laps = 0 THEN 'no_history'
               WHEN n_labelled = 0 THEN 'no_overlap' WHEN n_labelled = 1 THEN 'too_few'
               ELSE 'ready' END AS status
FROM counts
