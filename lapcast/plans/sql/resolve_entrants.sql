SELECT entry_id, race_id, coalesce(q.driver, n.driver) AS driver, driver_name,
       CASE WHEN q.driver IS NOT NULL THEN 'code' WHEN n.driver IS NOT NULL THEN 'name'
            ELSE 'none' END AS matched_by,
       CASE WHEN isfinite(quali_s) THEN quali_s END AS quali_s,
       nullif(count(coalesce(q.driver, n.driver))
              OVER (PARTITION BY race_id, coalesce(q.driver, n.driver)), 0) AS times_listed
FROM qualifying q
LEFT JOIN driver_names n USING (driver_name)
