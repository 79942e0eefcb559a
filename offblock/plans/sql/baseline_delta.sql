-- uses: best_model, metric_summary
WITH figures AS (
    SELECT run_name, model_name, unnest(['pr_auc', 'opt_p', 'opt_r']) AS metric,
           unnest([pr_auc, opt_p, opt_r]) AS figure
    FROM metric_summary
    SEMI JOIN best_model USING (run_name, model_name)
)
SELECT later.run_name, metric, later.model_name, base.run_name AS baseline_run,
       base.model_name AS baseline_model, base.figure AS baseline_value,
       later.figure AS run_value, later.figure - base.figure AS delta
FROM figures later
JOIN figures base USING (metric)
WHERE base.run_name = (SELECT min(run_name) FROM figures) AND later.run_name > base.run_name
