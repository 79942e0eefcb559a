-- Per model and distinct score: the flights at it, those flagged by it, and the class totals.
-- uses: valid_scores
SELECT DISTINCT run_name, model_name, score AS threshold,
       count(*) FILTER (was_delayed = 1) OVER (PARTITION BY run_name, model_name, score) AS pos,
       count(*) FILTER (was_delayed = 1) OVER flagged AS tp,
       count(*) FILTER (was_delayed = 0) OVER flagged AS fp,
       count(*) FILTER (was_delayed = 1) OVER model AS n_pos,
       count(*) FILTER (was_delayed = 0) OVER model AS n_neg
FROM valid_scores
WINDOW model AS (PARTITION BY run_name, model_name),
       flagged AS (PARTITION BY run_name, model_name ORDER BY score DESC)
