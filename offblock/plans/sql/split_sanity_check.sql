-- uses: labelled_flights, calendar_features, arrival_features, unseen_destinations
SELECT airport, split, count(*) AS n_rows, count(DISTINCT dest_airport) AS n_destinations,
       100 * avg(delay_label) AS delayed_pct, 100 * avg(is_weekend) AS weekend_pct,
       100 * avg(is_holiday) AS holiday_pct, 100 * avg(is_school_break) AS school_break_pct,
       100 * avg(is_free_day) AS free_day_pct,
       100 * avg((origin_daily_arrival_n > 0)::INT) AS daily_history_pct,
       100 * avg((origin_7d_arrival_n > 0)::INT) AS history_7d_pct,
       avg(origin_7d_arrival_delay_mean) AS history_7d_mean,
       max(origin_7d_arrival_delay_mean) AS history_7d_max,
       count(DISTINCT dest_airport) FILTER (u.n_flights IS NOT NULL) AS unseen_destinations,
       count(u.n_flights) AS unseen_flights, 100 * count(u.n_flights) / count(*) AS unseen_pct
FROM labelled_flights
JOIN calendar_features USING (row_id)
JOIN arrival_features USING (row_id)
LEFT JOIN unseen_destinations u USING (airport, dest_airport)
GROUP BY airport, split
