-- uses: hourly_weather
SELECT station, count(*) AS n_hours, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts,
       min(temp_c) AS temp_min, max(temp_c) AS temp_max,
       min(dewpoint_c) AS dewpoint_min, max(dewpoint_c) AS dewpoint_max,
       min(wind_kts) AS wind_min, max(wind_kts) AS wind_max,
       min(pressure_hpa) AS pressure_min, max(pressure_hpa) AS pressure_max,
       sum(precip_1h_mm) AS precip_total_mm
FROM hourly_weather
GROUP BY station
