-- uses: decoded_weather_lines, hourly_weather
SELECT l.station, l.file_name, count(*) AS n_lines,
       count(*) FILTER (NOT is_well_formed) AS n_malformed,
       count(*) FILTER (is_well_formed AND l.ts_utc IS NULL) AS n_bad_time,
       count(*) FILTER (l.ts_utc IS NOT NULL AND kept.line_id IS NULL) AS n_replaced,
       count(kept.line_id) AS n_kept
FROM decoded_weather_lines l
LEFT JOIN hourly_weather kept ON kept.line_id = l.line_id
GROUP BY l.station, l.file_name
