-- uses: labelled_flights
SELECT row_id, split,
       count(*) FILTER (split = 'train' AND dest_airport IS NOT NULL AND flight_number IS NOT NULL)
           OVER (PARTITION BY airport, carrier_code, dest_airport, flight_number)
           AS flight_combo_freq,
       count(*) FILTER (split = 'train' AND dest_airport IS NOT NULL)
           OVER (PARTITION BY airport, dest_airport) AS dest_freq
FROM labelled_flights
