-- uses: labelled_flights, calendar_features, clock_features, arrival_features
-- uses: cancellation_features, frequency_encoding
SELECT row_id, f.airport, f.split, carrier_code, f.flight_date, flight_number, dest_airport,
       sched_dep_time, departure_delay_min, delay_label, dow_sin, dow_cos, month_sin, month_cos,
       dayofweek, month, is_weekend, is_holiday, is_school_break, sched_dep_hour,
       sched_dep_min_of_day, tod_sin, tod_cos, sched_elapsed_min, dest_freq,
       origin_daily_arrival_delay_mean, origin_7d_arrival_delay_mean, cancellations_on_day,
       dest_3d_arrival_delay_mean, is_congestion_window
FROM labelled_flights f
JOIN calendar_features USING (row_id)
JOIN clock_features USING (row_id)
JOIN arrival_features USING (row_id)
JOIN cancellation_features USING (row_id)
JOIN frequency_encoding USING (row_id)
