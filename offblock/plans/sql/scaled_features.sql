-- uses: feature_values, training_statistics
SELECT *
FROM (
    SELECT row_id, split, delay_label,
           CASE WHEN split = 'train'
                THEN count(*) OVER (PARTITION BY split)
                     / (2 * count(*) OVER (PARTITION BY split, delay_label)) END AS weight,
           feature, (coalesce(x, fill_value) - mean) / scale AS scaled
    FROM feature_values
    JOIN training_statistics USING (feature)
) PIVOT (min(scaled) FOR feature IN (
    'dow_sin', 'dow_cos', 'month_sin', 'month_cos', 'dayofweek', 'month', 'is_weekend',
    'is_holiday', 'is_school_break', 'sched_dep_hour', 'sched_dep_min_of_day', 'tod_sin',
    'tod_cos', 'sched_elapsed_min', 'dest_freq', 'origin_daily_arrival_delay_mean',
    'origin_7d_arrival_delay_mean', 'cancellations_on_day', 'temp_c', 'wind_kts',
    'precip_1h_mm', 'pressure_hpa', 'dest_3d_arrival_delay_mean', 'is_congestion_window'))
