-- uses: complete_departures, arrival_features
SELECT airport, dest_airport, origin_7d_arrival_delay_mean > 1e-9 AS inbound_late,
       count(*) AS n_flights, sum(delay_label)::BIGINT AS n_delayed, avg(delay_label) AS delay_rate
FROM complete_departures
JOIN arrival_features USING (row_id)
WHERE dest_airport IS NOT NULL
GROUP BY ALL
