-- uses: flight_records
SELECT table_name, airport,
       row_number() OVER (PARTITION BY table_name, airport
                          ORDER BY count(*) DESC, other_airport) AS rank_no,
       other_airport, count(*) AS n_flights
FROM flight_records
WHERE table_name IN ('departures', 'arrivals') AND other_airport IS NOT NULL
GROUP BY table_name, airport, other_airport
QUALIFY rank_no <= 10
