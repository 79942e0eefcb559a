-- Every raw departure row with the first reason to reject it, and its typed fields.
-- uses: type_departures
SELECT raw.row_id, raw.airport, typed.* EXCLUDE (row_id, airport),
       CASE WHEN typed.row_id IS NULL THEN 'not_record'
            WHEN typed.departure_delay_min IS NULL THEN 'null_delay'
            WHEN typed.sched_elapsed_min IS NULL THEN 'null_duration'
            WHEN typed.flight_date IS NULL THEN 'null_date'
            ELSE 'accepted' END AS status
FROM departures raw
LEFT JOIN type_departures typed ON typed.row_id = raw.row_id
