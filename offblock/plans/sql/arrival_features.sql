-- uses: type_departures, route_arrival_history
SELECT row_id, coalesce(daily_mean, 0) AS origin_daily_arrival_delay_mean,
       coalesce(daily_n, 0) AS origin_daily_arrival_n,
       coalesce(mean_7d, 0) AS origin_7d_arrival_delay_mean,
       coalesce(n_7d, 0) AS origin_7d_arrival_n,
       coalesce(mean_3d, 0) AS dest_3d_arrival_delay_mean
FROM type_departures d
LEFT JOIN route_arrival_history h
  ON h.airport = d.airport AND h.flight_date = d.flight_date AND h.origin_airport = d.dest_airport
