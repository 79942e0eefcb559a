-- uses: ranking_metrics, threshold_strategies
SELECT run_name, model_name, pr_auc, roc_auc, brier,
       d.threshold AS threshold_05, d.f1 AS f1_05, d.precision AS p_05, d.recall AS r_05,
       b.threshold AS opt_threshold_f1, b.precision AS opt_p, b.recall AS opt_r, b.f1 AS opt_f1,
       s.threshold AS p07_threshold, s.precision AS p07_p, s.recall AS p07_r, s.f1 AS p07_f1,
       x.threshold AS p06_threshold, x.precision AS p06_p, x.recall AS p06_r, x.f1 AS p06_f1
FROM ranking_metrics
JOIN threshold_strategies d USING (run_name, model_name)
JOIN threshold_strategies b USING (run_name, model_name)
JOIN threshold_strategies s USING (run_name, model_name)
JOIN threshold_strategies x USING (run_name, model_name)
WHERE d.strategy = 'default' AND b.strategy = 'best_f1'
  AND s.strategy = 'precision_70' AND x.strategy = 'precision_60'
