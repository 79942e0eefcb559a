-- uses: type_departures, calendar_days
SELECT row_id, d.flight_date, dayofweek, day, month, weekofyear, quarter, is_weekend, is_holiday,
       is_school_break, (is_weekend + is_holiday + is_school_break > 0)::BIGINT AS is_free_day,
       dow_sin, dow_cos, month_sin, month_cos
FROM type_departures d
JOIN calendar_days c ON c.airport = d.airport AND c.flight_date IS NOT DISTINCT FROM d.flight_date
