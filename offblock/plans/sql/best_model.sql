-- uses: ranking_metrics
SELECT run_name, model_name, count(*) OVER (PARTITION BY run_name) AS n_models, pr_auc, lift
FROM (SELECT *, max(pr_auc) OVER (PARTITION BY run_name) AS highest FROM ranking_metrics)
QUALIFY row_number() OVER (
    PARTITION BY run_name
    ORDER BY highest - pr_auc <= 1e-12 DESC NULLS LAST,
             list_position(['logistic', 'forest', 'boosted'], model_name) NULLS LAST,
             model_name) = 1
