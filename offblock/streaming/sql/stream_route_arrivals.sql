-- uses: type_arrivals
SELECT airport, origin_airport, flight_date, count(*) AS daily_n,
       avg(arrival_delay_min) AS daily_mean, count(*) FILTER (arrival_delay_min >= 15) AS n_delayed
FROM type_arrivals
WHERE arrival_delay_min IS NOT NULL AND flight_date IS NOT NULL AND origin_airport IS NOT NULL
GROUP BY ALL
