-- Average precision as the mean precision at each delayed flight; the ROC area from mid-ranks.
-- uses: valid_scores
WITH ranked AS (
    SELECT *, avg(was_delayed) OVER (model ORDER BY score DESC) AS precision_here,
           (rank() OVER (model ORDER BY score) + count(*) OVER (model ORDER BY score)) / 2
               AS mid_rank
    FROM valid_scores
    WINDOW model AS (PARTITION BY run_name, model_name)
)
SELECT run_name, model_name, count(*) AS n_rows, avg(was_delayed) AS base_rate,
       avg(precision_here) FILTER (was_delayed = 1) AS pr_auc,
       (avg(mid_rank) FILTER (was_delayed = 1) - (sum(was_delayed) + 1) / 2)
           / nullif(sum(1 - was_delayed), 0) AS roc_auc,
       avg((score - was_delayed) ** 2) AS brier, pr_auc / base_rate AS lift
FROM ranked
GROUP BY run_name, model_name
