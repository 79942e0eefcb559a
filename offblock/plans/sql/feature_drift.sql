-- uses: feature_values, dataset_manifest
WITH counts AS (
    SELECT feature, round(x, 6) AS level, count(*) FILTER (split = 'train') AS in_train,
           count(*) FILTER (split = 'validation') AS in_val
    FROM feature_values
    WHERE x IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT feature, abs(sum(in_train) OVER up_to / nullif(sum(in_train) OVER whole, 0)
                        - sum(in_val) OVER up_to / nullif(sum(in_val) OVER whole, 0)) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY level)
)
SELECT feature, count(x) FILTER (split = 'train') AS n_train,
       count(x) FILTER (split = 'validation') AS n_val,
       avg(x) FILTER (split = 'train') AS train_mean,
       avg(x) FILTER (split = 'validation') AS val_mean, ks_distance
FROM (SELECT unnest(feature_columns) AS feature FROM dataset_manifest)
LEFT JOIN feature_values USING (feature)
LEFT JOIN (SELECT feature, max(gap) AS ks_distance FROM gaps GROUP BY feature) USING (feature)
GROUP BY feature, ks_distance
