-- uses: timed_records
SELECT row_id, clock[1] AS sched_dep_hour, clock[2] AS sched_dep_minute,
       60 * clock[1] + clock[2] AS sched_dep_min_of_day,
       CASE WHEN clock[1] IS NULL THEN -1 WHEN clock[1] < 6 THEN 0 WHEN clock[1] < 12 THEN 1
            WHEN clock[1] < 18 THEN 2 ELSE 3 END::BIGINT AS time_of_day,
       sin(2 * pi() * sched_dep_min_of_day / 1440) AS tod_sin,
       cos(2 * pi() * sched_dep_min_of_day / 1440) AS tod_cos,
       (isodow(flight_date) <= 5 AND clock[1] IN (15, 16, 17))::BIGINT AS is_congestion_window
FROM timed_records
WHERE table_name = 'departures'
