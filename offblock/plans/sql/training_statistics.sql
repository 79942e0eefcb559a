-- uses: feature_values, dataset_manifest
WITH filled AS (
    SELECT feature, x, median(x) OVER (PARTITION BY feature) AS fill
    FROM feature_values
    WHERE split = 'train'
)
SELECT names.feature, count(filled.feature) - count(x) AS n_missing, min(fill) AS fill_value,
       avg(coalesce(x, fill)) AS mean,
       if(stddev_pop(coalesce(x, fill)) < 1e-9, 1, stddev_pop(coalesce(x, fill))) AS scale
FROM (SELECT unnest(feature_columns) AS feature FROM dataset_manifest) names
LEFT JOIN filled ON filled.feature = names.feature
GROUP BY names.feature
