SELECT race_id, team, points,
       points / nullif(max(points) OVER (PARTITION BY race_id), 0) AS team_score
FROM team_points
