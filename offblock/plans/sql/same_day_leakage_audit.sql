-- uses: timed_records
SELECT d.row_id, count(a.delay) AS day_n, coalesce(avg(a.delay), 0) AS day_mean,
       count(*) FILTER (a.minute_of_day + a.delay < d.minute_of_day) AS known_n,
       coalesce(avg(a.delay) FILTER (a.minute_of_day + a.delay < d.minute_of_day), 0) AS known_mean
FROM (SELECT * FROM timed_records WHERE table_name = 'departures' AND sched_local IS NOT NULL) d
LEFT JOIN (SELECT * FROM timed_records WHERE table_name = 'arrivals') a
  ON a.airport = d.airport AND a.flight_date = d.flight_date AND a.origin_airport = d.dest_airport
GROUP BY d.row_id
