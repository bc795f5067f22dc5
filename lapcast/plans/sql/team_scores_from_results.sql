WITH totals AS (
    SELECT r.race_id, team, coalesce(sum(points), 0)::BIGINT AS points
    FROM races r
    JOIN (SELECT * FROM race_results JOIN races USING (race_id)) past
      ON past.series_id = r.series_id AND past.season = r.season AND past.round_no < r.round_no
    WHERE team IS NOT NULL
    GROUP BY r.race_id, team
)
SELECT *, points / nullif(max(points) OVER (PARTITION BY race_id), 0) AS team_score
FROM totals
