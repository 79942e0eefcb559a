-- One row per labelled flight and feature.
-- uses: prepare_features
SELECT *
FROM (
    SELECT row_id, split, delay_label,
           COLUMNS(* EXCLUDE (row_id, airport, split, carrier_code, flight_date, flight_number,
                              dest_airport, sched_dep_time, departure_delay_min,
                              delay_label))::DOUBLE
    FROM prepare_features
) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (row_id, split, delay_label))))
