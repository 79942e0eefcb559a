-- The rows of all four flight tables that are flights, typed.
-- uses: stripped_rows
SELECT *, coalesce(dest_airport, origin_airport) AS other_airport,
       coalesce(departure_delay_min, arrival_delay_min) AS delay
FROM (
    SELECT table_name, row_id, airport, loaded_at, carrier_code, tail_number,
           dest_airport, origin_airport, COLUMNS('_time$'),
           CASE WHEN regexp_full_match(flight_date, '\d{1,2}/\d{1,2}/\d{4}')
                 AND flight_date NOT LIKE '%/0000'
                THEN try_strptime(flight_date, '%m/%d/%Y')::DATE END AS flight_date,
           nullif(regexp_extract(COLUMNS('^flight_number$|_min$'),
                                 '^([+-]?\d{1,9})(\.0+)?$', 1), '')::BIGINT
    FROM stripped_rows
    WHERE regexp_full_match(carrier_code, '[A-Z0-9]{2,3}')
)
