-- uses: departure_utc_hour, hourly_weather
SELECT row_id, a.station, hour_utc, temp_c, dewpoint_c, wind_kts, pressure_hpa, precip_1h_mm,
       precip_6h_mm
FROM departure_utc_hour
LEFT JOIN airports a USING (airport)
LEFT JOIN hourly_weather w ON w.station = a.station AND w.ts_utc = hour_utc
