-- uses: labelled_flights, type_disruptions
SELECT airport, split,
       CASE (SELECT min(table_name) FROM type_disruptions e
             WHERE e.airport = f.airport AND e.flight_date = f.flight_date
               AND e.carrier_code = f.carrier_code AND e.flight_number = f.flight_number
               AND e.dest_airport = f.dest_airport)
           WHEN 'cancellations' THEN 'cancelled' WHEN 'diversions' THEN 'diverted'
           ELSE 'operated' END AS fate,
       count(*) AS n_flights, avg(delay_label) AS delay_rate,
       count(*) FILTER (departure_delay_min = 0) AS n_zero_delay
FROM labelled_flights f
GROUP BY airport, split, fate
