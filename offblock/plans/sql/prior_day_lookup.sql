-- uses: normalize_requests, airport_arrival_history, cancellation_days
SELECT request_id, r.flight_date, coalesce(daily_mean, 0) AS prior_mean,
       coalesce(daily_n, 0) AS prior_n, coalesce(mean_7d, 0) AS prior_7d_mean,
       coalesce(n_7d, 0) AS prior_7d_n, coalesce(n_cancelled, 0) AS cancellations_on_day
FROM normalize_requests r
LEFT JOIN airport_arrival_history h ON h.airport = r.airport AND h.flight_date = r.flight_date - 1
LEFT JOIN cancellation_days c ON c.airport = r.airport AND c.flight_date = r.flight_date
WHERE error IS NULL
