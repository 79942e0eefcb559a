-- uses: normalize_requests, labelled_flights
SELECT request_id,
       (SELECT count(*) FROM labelled_flights f
        WHERE split = 'train' AND f.airport = r.airport AND f.carrier_code = r.carrier_code
          AND f.flight_number = r.flight_number) AS flight_freq,
       (SELECT count(*) FROM labelled_flights f
        WHERE split = 'train' AND f.airport = r.airport
          AND upper(f.dest_airport) = r.dest_airport) AS dest_freq
FROM normalize_requests r
WHERE error IS NULL
