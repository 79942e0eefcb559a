-- uses: message_objects
WITH sent AS (
    SELECT message_id, body -> 'weather' AS weather,
           CASE coalesce(json_type(body, 'weather'), 'NULL')
               WHEN 'NULL' THEN 'none' WHEN 'OBJECT' THEN 'object' ELSE 'raw' END AS weather_kind
    FROM message_objects
    WHERE body IS NOT NULL
), typed AS (
    SELECT *,
           [if(json_type(weather, k) = 'VARCHAR', json_extract_string(weather, k), NULL)
            FOR k IN ['$.source', '$.hour_utc']] AS texts,
           [if(json_type(weather, k) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
               json_extract_string(weather, k), NULL)::DOUBLE
            FOR k IN ['$.temp_c', '$.wind_kts', '$.vis_m', '$.precip_mm', '$.pressure_hpa']
           ] AS numbers
    FROM sent
)
SELECT message_id, weather_kind, texts[1] AS source, texts[2] AS hour_utc, numbers[1] AS temp_c,
       numbers[2] AS wind_kts, numbers[3] AS vis_m, numbers[4] AS precip_mm,
       numbers[5] AS pressure_hpa, if(weather_kind = 'raw', weather ->> '$', NULL) AS raw_text
FROM typed
