-- Every weather line with whether it is well-formed, its time if that is real, and its measures.
WITH split_lines AS (
    SELECT *, regexp_extract_all(
        regexp_extract(line_text, '^[ \t]*\d{4}([ \t]+\d{1,2}){3}([ \t]+-?\d+){8}'), '-?\d+') AS t
    FROM weather_lines
), numbered AS (
    SELECT *, [nullif(x::DOUBLE, -9999) FOR x IN t] AS v FROM split_lines
)
SELECT station,
       CASE WHEN v[1] > 0 AND v[4] <= 23
            THEN try_strptime(concat_ws(' ', t[1], t[2], t[3], t[4]), '%Y %m %d %H') END AS ts_utc,
       v[5] / 10 AS temp_c, v[6] / 10 AS dewpoint_c, v[9] / 10 * 1.94384 AS wind_kts,
       v[8] AS wind_dir, v[7] / 10 AS pressure_hpa,
       if(v[11] = -1, 0, v[11] / 10) AS precip_1h_mm, if(v[12] = -1, 0, v[12] / 10) AS precip_6h_mm,
       v[10] AS sky_cov_code, file_name, line_id, coalesce(len(t) = 12, false) AS is_well_formed
FROM numbered
