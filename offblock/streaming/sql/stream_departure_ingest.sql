-- uses: departure_statuses
SELECT row_id, airport, status, carrier_code, flight_date, flight_number, dest_airport,
       sched_elapsed_min, departure_delay_min, (departure_delay_min >= 15)::BIGINT AS delay_label
FROM departure_statuses
WHERE status = 'accepted'
UNION ALL BY NAME
SELECT row_id, airport, status FROM departure_statuses WHERE status <> 'accepted'
