SELECT event_name, grid_place, count(*) AS n_starts, count(finish_place) AS n_classified,
       count(*) FILTER (finish_place < grid_place) AS n_gained,
       count(*) FILTER (finish_place < grid_place) / count(*) AS gain_share,
       avg(finish_place - grid_place) AS mean_change
FROM race_results
JOIN races USING (race_id)
WHERE grid_place IS NOT NULL
GROUP BY event_name, grid_place
