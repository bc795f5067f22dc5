WITH documents AS (
    SELECT fetch_id, race_id, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM forecasts
), lists AS (
    SELECT fetch_id, race_id, json_extract(body, '$.list[*]') AS slots
    FROM documents
    WHERE json_type(body, '$.list') = 'ARRAY'
), elements AS (
    SELECT fetch_id, race_id, generate_subscripts(slots, 1) AS slot_no, unnest(slots) AS slot
    FROM lists
)
SELECT fetch_id, slot_no::INT AS slot_no, race_id, slot ->> '$.dt_txt' AS dt_txt,
       CASE WHEN json_type(slot, '$.pop') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (slot ->> '$.pop')::DOUBLE END AS rain_prob,
       CASE WHEN json_type(slot, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (slot ->> '$.main.temp')::DOUBLE END AS temp_c
FROM elements
