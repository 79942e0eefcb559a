-- The archived scores that have an outcome and a probability.
SELECT * FROM model_scores WHERE was_delayed IN (0, 1) AND score BETWEEN 0 AND 1
