-- uses: flight_records
SELECT airport, carrier_code, date_trunc('month', flight_date)::DATE AS month_start,
       count(*) FILTER (table_name = 'departures') AS n_departures,
       count(*) FILTER (table_name = 'cancellations') AS n_cancelled,
       count(*) FILTER (table_name = 'diversions') AS n_diverted,
       100 * n_cancelled / nullif(n_departures, 0) AS cancelled_pct,
       100 * n_diverted / nullif(n_departures, 0) AS diverted_pct
FROM flight_records
WHERE table_name <> 'arrivals' AND flight_date IS NOT NULL
GROUP BY airport, carrier_code, month_start
