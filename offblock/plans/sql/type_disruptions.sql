-- uses: flight_records
SELECT table_name, row_id, airport, carrier_code, flight_date, flight_number, tail_number,
       dest_airport
FROM flight_records
WHERE table_name IN ('cancellations', 'diversions')
