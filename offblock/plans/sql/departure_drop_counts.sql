-- uses: departure_statuses, labelled_flights
SELECT s.airport, count(*) AS n_raw,
       count(*) FILTER (status = 'not_record') AS n_not_record,
       count(*) FILTER (status = 'null_delay') AS n_null_delay,
       count(*) FILTER (status = 'null_duration') AS n_null_duration,
       count(*) FILTER (status = 'null_date') AS n_null_date,
       count(*) FILTER (status = 'accepted' AND split IS NULL) AS n_after_cutoff,
       count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'validation') AS n_val,
       count(*) FILTER (split = 'train' AND delay_label = 1) AS n_train_delayed,
       count(*) FILTER (split = 'validation' AND delay_label = 1) AS n_val_delayed
FROM departure_statuses s
LEFT JOIN labelled_flights USING (row_id)
GROUP BY s.airport
