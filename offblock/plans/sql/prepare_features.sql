-- uses: prepare_features_no_weather, daily_weather
SELECT f.* EXCLUDE (dest_3d_arrival_delay_mean, is_congestion_window), temp_c, wind_kts,
       precip_1h_mm, pressure_hpa, dest_3d_arrival_delay_mean, is_congestion_window
FROM prepare_features_no_weather f
LEFT JOIN daily_weather USING (airport, flight_date)
