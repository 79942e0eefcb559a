-- uses: complete_departures, hourly_weather_join
WITH means AS (
    SELECT airport, flight_date, count(*) AS n_flights, avg(temp_c) AS temp_c,
           avg(wind_kts) AS wind_kts, avg(precip_1h_mm) AS precip_1h_mm,
           avg(pressure_hpa) AS pressure_hpa
    FROM complete_departures
    JOIN hourly_weather_join USING (row_id)
    WHERE flight_date IS NOT NULL
    GROUP BY airport, flight_date
), filled_forward AS (
    SELECT airport, flight_date, n_flights,
           last_value(COLUMNS(* EXCLUDE (airport, flight_date, n_flights)) IGNORE NULLS) OVER (
               PARTITION BY airport ORDER BY flight_date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
    FROM means
)
SELECT airport, flight_date, n_flights,
       first_value(COLUMNS(* EXCLUDE (airport, flight_date, n_flights)) IGNORE NULLS) OVER (
           PARTITION BY airport ORDER BY flight_date ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
FROM filled_forward
