-- uses: valid_scores, threshold_strategies
SELECT run_name, model_name, threshold,
       count(*) FILTER (score >= threshold AND was_delayed = 1) AS tp,
       count(*) FILTER (score >= threshold AND was_delayed = 0) AS fp,
       count(*) FILTER (score < threshold AND was_delayed = 1) AS fn,
       count(*) FILTER (score < threshold AND was_delayed = 0) AS tn
FROM valid_scores
JOIN threshold_strategies USING (run_name, model_name)
WHERE strategy = 'best_f1'
GROUP BY ALL
