-- uses: normalize_requests, calendar_days, labelled_flights, route_arrival_history
-- uses: cancellation_days, daily_weather
SELECT request_id, coalesce(COLUMNS(* EXCLUDE (request_id, defaulted))::DOUBLE, 0), defaulted
FROM (
    SELECT request_id, dow_sin, dow_cos, month_sin, month_cos, dayofweek, month, is_weekend,
           is_holiday, is_school_break, sched_dep_hour,
           60 * sched_dep_hour + sched_dep_minute AS sched_dep_min_of_day,
           sin(2 * pi() * sched_dep_min_of_day / 1440) AS tod_sin,
           cos(2 * pi() * sched_dep_min_of_day / 1440) AS tod_cos, sched_elapsed_min,
           (SELECT count(*) FROM labelled_flights f
            WHERE split = 'train' AND f.airport = r.airport
              AND f.dest_airport = r.dest_airport) AS dest_freq,
           daily_mean AS origin_daily_arrival_delay_mean, mean_7d AS origin_7d_arrival_delay_mean,
           n_cancelled AS cancellations_on_day, temp_c, wind_kts, precip_1h_mm, pressure_hpa,
           mean_3d AS dest_3d_arrival_delay_mean,
           dayofweek < 5 AND sched_dep_hour IN (15, 16, 17) AS is_congestion_window,
           if(precip_1h_mm IS NULL, ['precip_1h_mm'], [])
           || if(pressure_hpa IS NULL, ['pressure_hpa'], [])
           || if(temp_c IS NULL, ['temp_c'], [])
           || if(wind_kts IS NULL, ['wind_kts'], []) AS defaulted
    FROM normalize_requests r
    JOIN calendar_days USING (airport, flight_date)
    LEFT JOIN cancellation_days USING (airport, flight_date)
    LEFT JOIN daily_weather USING (airport, flight_date)
    LEFT JOIN route_arrival_history h
      ON h.airport = r.airport AND h.flight_date = r.flight_date
     AND h.origin_airport = r.dest_airport
    WHERE error IS NULL
)
