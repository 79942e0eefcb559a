-- The number of cancellations per airport and day.
-- uses: flight_records
SELECT airport, flight_date, count(*) AS n_cancelled
FROM flight_records
WHERE table_name = 'cancellations'
GROUP BY airport, flight_date
