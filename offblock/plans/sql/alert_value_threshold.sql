-- uses: valid_scores, score_thresholds
SELECT run_name, model_name, threshold, tp, fp, 1500 * tp - 200 * fp AS net_value, default_net_value
FROM score_thresholds
JOIN (SELECT run_name, model_name,
             sum(if(score < 0.5, 0, if(was_delayed = 1, 1500, -200)))::BIGINT AS default_net_value
      FROM valid_scores
      GROUP BY ALL) USING (run_name, model_name)
QUALIFY row_number() OVER (PARTITION BY run_name, model_name ORDER BY net_value DESC, threshold) = 1
