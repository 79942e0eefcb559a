-- uses: labelled_flights
SELECT airport, dest_airport, count(*) AS n_flights, min(flight_date) AS first_date,
       100 * count(*) / (SELECT count(*) FROM labelled_flights a
                         WHERE a.airport = v.airport AND a.split = 'validation') AS share_pct
FROM labelled_flights v
ANTI JOIN (SELECT * FROM labelled_flights WHERE split = 'train') t USING (airport, dest_airport)
WHERE split = 'validation' AND dest_airport IS NOT NULL
GROUP BY airport, dest_airport
