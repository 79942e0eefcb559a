-- uses: normalize_requests, route_arrival_history, airport_arrival_history
SELECT request_id,
       CASE WHEN h.daily_n IS NOT NULL THEN 'route' WHEN p.daily_n IS NOT NULL THEN 'prior_day'
            ELSE 'none' END AS history_source,
       coalesce(h.daily_mean, p.daily_mean, 0) AS origin_daily_arrival_delay_mean,
       coalesce(h.daily_n, p.daily_n, 0) AS origin_daily_arrival_n,
       coalesce(if(history_source = 'route', h.mean_7d, p.mean_7d), 0)
           AS origin_7d_arrival_delay_mean,
       coalesce(if(history_source = 'route', h.n_7d, p.n_7d), 0) AS origin_7d_arrival_n,
       coalesce(if(history_source = 'route', h.mean_3d, p.mean_3d), 0) AS dest_3d_arrival_delay_mean
FROM normalize_requests r
LEFT JOIN route_arrival_history h
  ON h.airport = r.airport AND h.flight_date = r.flight_date AND h.origin_airport = r.dest_airport
LEFT JOIN (
    SELECT *, avg(daily_mean) OVER (PARTITION BY airport ORDER BY flight_date ROWS 2 PRECEDING)
               AS mean_3d
    FROM airport_arrival_history
) p
  ON p.airport = r.airport AND p.flight_date = r.flight_date - 1 AND p.daily_n > 0
WHERE error IS NULL
