-- The rows of all four raw flight tables, with white space removed around every export field.
SELECT table_name, row_id, airport, loaded_at,
       nullif(regexp_replace(COLUMNS(* EXCLUDE (table_name, row_id, airport, loaded_at)),
                             '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
FROM (
    SELECT 'departures' AS table_name, * FROM departures
    UNION ALL BY NAME SELECT 'arrivals' AS table_name, * FROM arrivals
    UNION ALL BY NAME SELECT 'cancellations' AS table_name, * FROM cancellations
    UNION ALL BY NAME SELECT 'diversions' AS table_name, * FROM diversions
)
