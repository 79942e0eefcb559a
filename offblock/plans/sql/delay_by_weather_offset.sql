-- uses: complete_departures, hourly_weather_join, hourly_weather
SELECT airport, hours_offset, delay_label, count(*) AS n_flights, avg(w.temp_c) AS temp_c,
       avg(w.wind_kts) AS wind_kts, avg(w.precip_1h_mm) AS precip_1h_mm,
       avg(w.pressure_hpa) AS pressure_hpa
FROM (SELECT *, unnest([0, -1, -2, -3])::BIGINT AS hours_offset FROM complete_departures)
JOIN hourly_weather_join f USING (row_id)
JOIN hourly_weather w ON w.station = f.station AND w.ts_utc = f.hour_utc + to_hours(hours_offset)
GROUP BY ALL
