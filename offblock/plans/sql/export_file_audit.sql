-- uses: export_records
SELECT l.file_path,
       nullif(regexp_extract(
           l.file_path,
           'Detailed_Statistics_(Departures|Arrivals|Cancellation|Diversion)\.csv$', 1),
           '') AS kind,
       count(*) AS n_lines, count(r.line_id) AS n_records,
       count(r.line_id) - count(flight_date) AS n_null_dates,
       min(flight_date) AS date_min, max(flight_date) AS date_max,
       count(*) FILTER (
           year(flight_date)
           <> nullif(regexp_extract(l.file_path, '(^|/)(\d{4})_[^/]*$', 2), '')::INT
       ) AS n_other_year,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM export_records o
           WHERE o.airport = r.airport AND o.kind = r.kind AND o.line_text = r.line_text
             AND o.file_path <> r.file_path
       )) AS n_shared
FROM export_lines l
LEFT JOIN export_records r ON r.line_id = l.line_id
GROUP BY l.file_path
