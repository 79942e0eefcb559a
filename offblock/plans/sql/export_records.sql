-- The lines of export files that are flights, with their leading fields typed.
WITH split_lines AS (
    SELECT *,
           regexp_extract(
               file_path,
               'Detailed_Statistics_(Departures|Arrivals|Cancellation|Diversion)\.csv$', 1) AS kind,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS pieces,
           [if(p LIKE '"%"', replace(p[2:-2], '""', '"'), p) FOR p IN pieces] AS unquoted,
           [nullif(regexp_replace(u, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
            FOR u IN unquoted] AS field,
           [nullif(regexp_extract(f, '^([+-]?\d{1,9})(\.0+)?$', 1), '')::BIGINT
            FOR f IN field] AS whole
    FROM export_lines
)
SELECT line_id, file_path, line_text, kind, airport, field[1] AS carrier_code,
       CASE WHEN regexp_full_match(field[2], '\d{1,2}/\d{1,2}/\d{4}') AND field[2] NOT LIKE '%/0000'
            THEN try_strptime(field[2], '%m/%d/%Y')::DATE END AS flight_date,
       whole[3] AS flight_number, field[4] AS tail_number, field[5] AS other_airport,
       if(kind IN ('Departures', 'Arrivals'), field[6], NULL) AS sched_time,
       if(kind IN ('Departures', 'Arrivals'), whole[8], NULL) AS sched_elapsed_min,
       if(kind IN ('Departures', 'Arrivals'), whole[10], NULL) AS delay_min
FROM split_lines
WHERE kind <> '' AND regexp_full_match(field[1], '[A-Z0-9]{2,3}')
