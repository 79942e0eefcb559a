-- uses: stripped_rows, flight_records
WITH layouts AS (
    SELECT table_name, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS field_no
    FROM (
        SELECT table_name,
               ['carrier_code', 'flight_date', 'flight_number', 'tail_number'] || own
               || if(len(own) > 1, ['delay_carrier_min', 'delay_weather_min', 'delay_nas_min',
                                    'delay_security_min', 'delay_late_aircraft_min'], []) AS fields
        FROM (VALUES
            ('departures', ['dest_airport', 'sched_dep_time', 'actual_dep_time',
                            'sched_elapsed_min', 'actual_elapsed_min', 'departure_delay_min',
                            'wheels_off_time', 'taxi_out_min']),
            ('arrivals', ['origin_airport', 'sched_arr_time', 'actual_arr_time',
                          'sched_elapsed_min', 'actual_elapsed_min', 'arrival_delay_min',
                          'wheels_on_time', 'taxi_in_min']),
            ('cancellations', ['dest_airport']),
            ('diversions', ['dest_airport'])) AS kinds(table_name, own)
    )
), cells AS (
    SELECT *
    FROM stripped_rows UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id, airport, loaded_at))))
)
SELECT table_name, airport, column_name, field_no::BIGINT AS field_no, count(*) AS n_rows,
       count(*) - count(cell) AS n_missing,
       count(*) FILTER (regexp_full_match(cell, '[+-]?\d{1,9}(\.0+)?')) AS n_whole,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN count(cell) = n_whole THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       if(column_name = 'flight_date', min(flight_date), NULL) AS date_min,
       if(column_name = 'flight_date', max(flight_date), NULL) AS date_max,
       if(column_name = 'flight_date', count(DISTINCT flight_date), NULL) AS n_dates
FROM cells
JOIN layouts USING (table_name, column_name)
JOIN flight_records USING (table_name, row_id, airport)
GROUP BY table_name, airport, column_name, field_no
