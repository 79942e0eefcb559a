-- uses: flight_records
SELECT airport, flight_date, count(*) FILTER (table_name = 'departures') AS n_departures,
       count(*) FILTER (departure_delay_min >= 15) AS n_delayed,
       count(*) FILTER (table_name = 'cancellations') AS n_cancelled,
       count(*) FILTER (table_name = 'diversions') AS n_diverted,
       avg(departure_delay_min) AS mean_delay
FROM flight_records
WHERE table_name <> 'arrivals' AND flight_date IS NOT NULL
GROUP BY ALL
