-- uses: labelled_flights
SELECT 24::BIGINT AS n_features, 7::BIGINT AS n_metadata,
       ['dow_sin', 'dow_cos', 'month_sin', 'month_cos', 'dayofweek', 'month', 'is_weekend',
        'is_holiday', 'is_school_break', 'sched_dep_hour', 'sched_dep_min_of_day', 'tod_sin',
        'tod_cos', 'sched_elapsed_min', 'dest_freq', 'origin_daily_arrival_delay_mean',
        'origin_7d_arrival_delay_mean', 'cancellations_on_day', 'temp_c', 'wind_kts',
        'precip_1h_mm', 'pressure_hpa', 'dest_3d_arrival_delay_mean', 'is_congestion_window'
       ] AS feature_columns,
       ['carrier_code', 'flight_date', 'flight_number', 'dest_airport', 'sched_dep_time',
        'departure_delay_min', 'delay_label'] AS metadata_columns,
       15::BIGINT AS delay_threshold_min, DATE '2025-07-01' AS split_date,
       count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'validation') AS n_val,
       100 * avg(delay_label) FILTER (split = 'train') AS train_delayed_pct,
       100 * avg(delay_label) FILTER (split = 'validation') AS val_delayed_pct,
       count(DISTINCT dest_airport) FILTER (split = 'train') AS n_unique_destinations,
       count(DISTINCT flight_number) FILTER (split = 'train') AS n_unique_flight_numbers,
       min(flight_date) FILTER (split = 'train') AS date_train_min,
       max(flight_date) FILTER (split = 'train') AS date_train_max,
       min(flight_date) FILTER (split = 'validation') AS date_val_min,
       max(flight_date) FILTER (split = 'validation') AS date_val_max
FROM labelled_flights
