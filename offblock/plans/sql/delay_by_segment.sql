-- uses: complete_departures, calendar_features, clock_features
SELECT airport, dimension, segment, count(*) AS n_flights, sum(delay_label)::BIGINT AS n_delayed,
       avg(delay_label) AS delay_rate, avg(departure_delay_min) AS mean_delay
FROM (
    SELECT airport, delay_label, departure_delay_min, month, dayofweek, is_holiday, is_school_break,
           time_of_day, is_congestion_window,
           floor(sched_elapsed_min / 60)::BIGINT AS duration_hours
    FROM complete_departures
    JOIN calendar_features USING (row_id)
    JOIN clock_features USING (row_id)
) UNPIVOT (
    segment FOR dimension IN (COLUMNS(* EXCLUDE (airport, delay_label, departure_delay_min))))
GROUP BY ALL
