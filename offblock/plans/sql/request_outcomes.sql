-- uses: normalize_requests, flight_records
WITH matched AS (
    SELECT request_id, airport, flight_date, list(table_name) AS tables,
           max({'at': loaded_at, 'id': row_id, 'delay': departure_delay_min})
               FILTER (table_name = 'departures') AS departure
    FROM normalize_requests
    LEFT JOIN flight_records USING (airport, carrier_code, flight_date, flight_number, dest_airport)
    WHERE error IS NULL
    GROUP BY request_id, airport, flight_date
)
SELECT request_id, airport, flight_date, departure.id AS departure_row_id,
       departure.delay AS departure_delay_min,
       CASE WHEN list_contains(tables, 'cancellations') THEN 'cancelled'
            WHEN list_contains(tables, 'diversions') THEN 'diverted'
            WHEN departure.delay IS NULL THEN 'unknown'
            WHEN departure.delay >= 15 THEN 'delayed' ELSE 'on_time' END AS outcome
FROM matched
