-- uses: valid_scores
SELECT run_name, model_name, date_trunc('week', flight_date)::DATE AS week_start,
       count(*) FILTER (score >= 0.5 AND was_delayed = 1) AS tp,
       count(*) FILTER (score >= 0.5 AND was_delayed = 0) AS fp,
       count(*) FILTER (score < 0.5 AND was_delayed = 1) AS fn,
       count(*) FILTER (score < 0.5 AND was_delayed = 0) AS tn,
       tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr,
       avg((score - was_delayed) ** 2) AS brier
FROM valid_scores
WHERE flight_date IS NOT NULL
GROUP BY run_name, model_name, week_start
