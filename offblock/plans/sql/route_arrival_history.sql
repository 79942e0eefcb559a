-- uses: type_arrivals
SELECT *,
       avg(daily_mean) OVER (route ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7d,
       (sum(daily_n) OVER (route ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::BIGINT AS n_7d,
       avg(daily_mean) OVER (route ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS mean_3d
FROM (
    SELECT airport, origin_airport, flight_date, avg(arrival_delay_min) AS daily_mean,
           count(*) AS daily_n
    FROM type_arrivals
    WHERE arrival_delay_min IS NOT NULL AND flight_date IS NOT NULL AND origin_airport IS NOT NULL
    GROUP BY airport, origin_airport, flight_date
)
WINDOW route AS (PARTITION BY airport, origin_airport ORDER BY flight_date)
