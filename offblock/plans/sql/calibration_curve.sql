-- uses: valid_scores
WITH sorted AS (
    SELECT run_name, model_name, list(score ORDER BY score) AS s, count(*) - 1 AS top
    FROM valid_scores
    GROUP BY ALL
), deciles AS (
    SELECT run_name, model_name,
           [s[k * top // 10 + 1]
            + (k * top % 10) / 10 * (s[(k * top + 9) // 10 + 1] - s[k * top // 10 + 1])
            FOR k IN range(1, 10)] AS edges
    FROM sorted
)
SELECT run_name, model_name, len([edge FOR edge IN edges IF edge < score]) AS bin,
       count(*) AS n_rows, avg(score) AS mean_score, avg(was_delayed) AS delayed_rate
FROM valid_scores
JOIN deciles USING (run_name, model_name)
GROUP BY ALL
