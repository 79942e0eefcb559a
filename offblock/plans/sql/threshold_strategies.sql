-- uses: valid_scores, score_thresholds
WITH candidates AS (
    SELECT *, unnest(['best_f1', 'precision_70', 'precision_60']) AS strategy,
           unnest([NULL, 10 * tp >= 7 * (tp + fp), 10 * tp >= 6 * (tp + fp)]) AS meets_floor
    FROM score_thresholds
), chosen AS (
    SELECT run_name, model_name, strategy, threshold, tp, fp, n_pos, meets_floor
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY run_name, model_name, strategy
        ORDER BY meets_floor DESC, 2 * tp / (tp + fp + n_pos) DESC, threshold) = 1
    UNION ALL
    SELECT run_name, model_name, 'default', 0.5,
           count(*) FILTER (score >= 0.5 AND was_delayed = 1),
           count(*) FILTER (score >= 0.5 AND was_delayed = 0),
           count(*) FILTER (was_delayed = 1), NULL
    FROM valid_scores
    GROUP BY run_name, model_name
)
SELECT run_name, model_name, strategy, threshold, if(tp = 0, 0, tp / (tp + fp)) AS "precision",
       if(tp = 0, 0, tp / n_pos) AS recall, if(tp = 0, 0, 2 * tp / (tp + fp + n_pos)) AS f1,
       meets_floor
FROM chosen
