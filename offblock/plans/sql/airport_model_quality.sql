-- uses: valid_scores
WITH ranked AS (
    SELECT *, avg(was_delayed) OVER (grp ORDER BY score DESC) AS precision_here,
           (rank() OVER (grp ORDER BY score) + count(*) OVER (grp ORDER BY score)) / 2 AS mid_rank,
           2 * sum(was_delayed) OVER (grp ORDER BY score DESC)
               / (count(*) OVER (grp ORDER BY score DESC) + sum(was_delayed) OVER grp) AS f1
    FROM valid_scores
    WHERE airport IS NOT NULL
    WINDOW grp AS (PARTITION BY run_name, model_name, airport)
)
SELECT run_name, model_name, airport, count(*) AS n_rows, avg(was_delayed) AS base_rate,
       avg(precision_here) FILTER (was_delayed = 1) AS pr_auc,
       (avg(mid_rank) FILTER (was_delayed = 1) - (sum(was_delayed) + 1) / 2)
           / nullif(sum(1 - was_delayed), 0) AS roc_auc,
       avg((score - was_delayed) ** 2) AS brier,
       first(score ORDER BY f1 DESC, score) AS opt_threshold_f1, max(f1) AS opt_f1
FROM ranked
GROUP BY run_name, model_name, airport
