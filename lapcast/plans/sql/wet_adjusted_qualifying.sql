WITH adjusted AS (
    SELECT entry_id, race_id, driver, quali_s, rain_prob, wet_factor,
           CASE WHEN count(wet_factor) OVER (PARTITION BY race_id) = 0 THEN quali_s
                ELSE wet_quali_s END AS adjusted_s
    FROM _entrant_lookups
)
SELECT *, adjusted_s * adjusted_s AS adjusted_sq,
       (row_number() OVER (PARTITION BY race_id ORDER BY quali_s NULLS LAST, entry_id))::INT
           AS dry_position,
       (row_number() OVER (PARTITION BY race_id ORDER BY adjusted_s NULLS LAST, entry_id))::INT
           AS adjusted_position
FROM adjusted
