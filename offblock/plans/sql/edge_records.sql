-- uses: flight_records
WITH ranked AS (
    SELECT *,
           row_number() OVER (grp ORDER BY flight_date, row_id) AS "first",
           row_number() OVER (grp ORDER BY flight_date DESC, row_id DESC) AS "last"
    FROM flight_records
    WHERE flight_date IS NOT NULL
    WINDOW grp AS (PARTITION BY table_name, airport)
)
SELECT table_name, airport, edge, rank_no, row_id, flight_date, carrier_code, flight_number,
       other_airport
FROM ranked UNPIVOT (rank_no FOR edge IN ("first", "last"))
WHERE rank_no <= 3
