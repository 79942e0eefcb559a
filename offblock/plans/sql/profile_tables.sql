-- uses: flight_records
SELECT * EXCLUDE (has_delays)
FROM (
    SELECT table_name, airport, table_name IN ('departures', 'arrivals') AS has_delays,
           count(*) AS n_rows, min(flight_date) AS date_min, max(flight_date) AS date_max,
           list_sort(list(DISTINCT carrier_code)) AS carriers,
           count(DISTINCT other_airport) AS n_other_airports,
           count(*) - count(tail_number) AS missing_tail,
           100 * missing_tail / n_rows AS missing_tail_pct,
           avg(delay) AS delay_mean, median(delay::DOUBLE) AS delay_median,
           stddev_samp(delay) AS delay_std, min(delay) AS delay_min, max(delay) AS delay_max,
           if(has_delays, count(*) FILTER (delay < 15), NULL) AS on_time_count,
           100 * on_time_count / n_rows AS on_time_pct,
           if(has_delays, count(*) FILTER (delay >= 15), NULL) AS delayed_count,
           100 * delayed_count / n_rows AS delayed_pct,
           if(has_delays, count(*) FILTER (delay < 0), NULL) AS early_count,
           100 * early_count / n_rows AS early_pct,
           if(has_delays, count(*) - count(delay), NULL) AS missing_delay,
           100 * missing_delay / n_rows AS missing_delay_pct
    FROM flight_records
    GROUP BY table_name, airport
)
