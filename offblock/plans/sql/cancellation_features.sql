-- uses: type_departures, cancellation_days
SELECT row_id, airport, flight_date, coalesce(n_cancelled, 0) AS cancellations_on_day
FROM type_departures
LEFT JOIN cancellation_days USING (airport, flight_date)
