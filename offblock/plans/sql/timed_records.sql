-- Departures and arrivals with the pieces of their scheduled clock, and their local time if valid.
-- uses: flight_records
SELECT *,
       CASE WHEN clock[1] BETWEEN 0 AND 23 AND clock[2] BETWEEN 0 AND 59
            THEN 60 * clock[1] + clock[2] END AS minute_of_day,
       flight_date + to_minutes(minute_of_day) AS sched_local
FROM (
    SELECT *,
           [nullif(regexp_extract(
                piece, '^[\pZ\t-\r\x85]*([+-]?\d{1,9})(\.0+)?[\pZ\t-\r\x85]*$', 1), '')::BIGINT
            FOR piece IN string_split(coalesce(sched_dep_time, sched_arr_time), ':')] AS clock
    FROM flight_records
    WHERE table_name IN ('departures', 'arrivals')
)
