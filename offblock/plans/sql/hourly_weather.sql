-- One row per station and hour, from the last usable line.
-- uses: decoded_weather_lines
SELECT * EXCLUDE (is_well_formed)
FROM decoded_weather_lines
WHERE ts_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, ts_utc ORDER BY file_name DESC, line_id DESC) = 1
