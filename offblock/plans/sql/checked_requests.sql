-- CSV requests and JSON messages, with defaults applied and the first fault named.
-- uses: message_objects
WITH cells AS (
    SELECT 'csv' AS channel, request_id AS id, airport, carrier_code, flight_date, flight_number,
           dest_airport, sched_dep_time, sched_elapsed_min, NULL::BIGINT AS numeric_time
    FROM flight_requests
    UNION ALL
    SELECT 'json', message_id, airport, body ->> 'carrier_code', body ->> 'date',
           body ->> 'flight_number', body ->> 'dest_airport', body ->> 'sched_dep_time',
           body ->> 'sched_elapsed_min',
           if(json_type(body, 'sched_dep_time') = 'UBIGINT',
              body ->> 'sched_dep_time', NULL)::BIGINT
    FROM message_objects
    WHERE body IS NOT NULL
), defaulted AS (
    SELECT channel, id, airport, numeric_time,
           upper(coalesce(nullif(carrier_code, ''), 'UA')) AS carrier_code,
           upper(coalesce(nullif(dest_airport, ''), 'UNK')) AS dest_airport,
           CASE WHEN regexp_matches(flight_date, '^\d{4}-\d\d-\d\d')
                 AND flight_date NOT LIKE '0000%'
                THEN try_cast(flight_date[1:10] AS DATE) END AS flight_date,
           [regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            FOR cell IN [coalesce(nullif(flight_number, ''), '0'),
                         coalesce(nullif(sched_dep_time, ''), '12:00'),
                         coalesce(nullif(sched_elapsed_min, ''), '120')]] AS text
    FROM cells
), typed AS (
    SELECT *,
           CASE WHEN numeric_time IS NOT NULL THEN [numeric_time // 100, numeric_time % 100]
                WHEN regexp_full_match(text[2], '\d{3,4}')
                THEN [try_cast(text[2] AS BIGINT) // 100, try_cast(text[2] AS BIGINT) % 100]
                ELSE [nullif(regexp_extract(
                          p, '^[\pZ\t-\r\x85]*([+-]?\d{1,9})(\.0+)?[\pZ\t-\r\x85]*$', 1),
                          '')::BIGINT
                      FOR p IN string_split(text[2], ':')] END AS clock,
           clock[1] IS NOT NULL AND clock[2] IS NOT NULL AS has_time,
           nullif(regexp_extract(text[3], '^[+-]?\d+(\.\d+)?$'), '')::DOUBLE AS duration
    FROM defaulted
)
SELECT channel, id, airport, carrier_code, flight_date,
       nullif(regexp_extract(text[1], '^([+-]?\d{1,9})(\.0+)?$', 1), '')::BIGINT AS flight_number,
       dest_airport, if(has_time, clock[1], NULL) AS sched_dep_hour,
       if(has_time, clock[2], NULL) AS sched_dep_minute, duration AS sched_elapsed_min,
       CASE WHEN flight_date IS NULL THEN 'bad_date' WHEN NOT has_time THEN 'bad_time'
            WHEN duration IS NULL THEN 'bad_duration' END AS error
FROM typed
