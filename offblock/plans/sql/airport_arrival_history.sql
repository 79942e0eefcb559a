-- uses: type_arrivals
SELECT *, avg(daily_mean) OVER week AS mean_7d, (sum(daily_n) OVER week)::BIGINT AS n_7d
FROM (
    SELECT airport, flight_date, avg(arrival_delay_min) AS daily_mean,
           count(arrival_delay_min) AS daily_n
    FROM type_arrivals
    WHERE flight_date IS NOT NULL
    GROUP BY airport, flight_date
)
WINDOW week AS (PARTITION BY airport ORDER BY flight_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
