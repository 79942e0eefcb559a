-- The calendar features of every airport and day on which a flight departs or is requested.
-- uses: type_departures, normalize_requests
SELECT airport, flight_date, isodow(flight_date) - 1 AS dayofweek, day(flight_date) AS day,
       month(flight_date) AS month, weekofyear(flight_date) AS weekofyear,
       quarter(flight_date) AS quarter, (isodow(flight_date) >= 6)::BIGINT AS is_weekend,
       (EXISTS (SELECT 1 FROM holidays WHERE holiday_date = flight_date))::BIGINT AS is_holiday,
       (EXISTS (SELECT 1 FROM airports a JOIN school_breaks USING (school_region)
                WHERE a.airport = d.airport AND flight_date BETWEEN start_date AND end_date
       ))::BIGINT AS is_school_break,
       sin(2 * pi() * (isodow(flight_date) - 1) / 7) AS dow_sin,
       cos(2 * pi() * (isodow(flight_date) - 1) / 7) AS dow_cos,
       sin(2 * pi() * month(flight_date) / 12) AS month_sin,
       cos(2 * pi() * month(flight_date) / 12) AS month_cos
FROM (SELECT airport, flight_date FROM type_departures
      UNION SELECT airport, flight_date FROM normalize_requests) d
