-- uses: route_arrival_history, flight_records
SELECT *, NOT EXISTS (
    SELECT 1 FROM flight_records r
    WHERE r.airport = h.airport AND r.origin_airport = h.origin_airport
      AND r.flight_date = h.flight_date AND r.arrival_delay_min IS NOT NULL
      AND r.loaded_at < TIMESTAMP '2025-07-01') AS is_new
FROM route_arrival_history h
