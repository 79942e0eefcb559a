-- uses: prepare_features
SELECT f.*, loaded_at >= TIMESTAMP '2025-09-15' AS is_new
FROM prepare_features f
JOIN departures USING (row_id)
