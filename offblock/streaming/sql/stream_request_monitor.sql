-- uses: parse_request_messages
SELECT m.airport, date_trunc('hour', sent_at) AS hour_start, count(*) AS n_deliveries,
       count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id) FILTER (error IS NULL) AS n_valid,
       count(DISTINCT message_id) FILTER (error = 'bad_json') AS n_bad_json,
       count(DISTINCT message_id) FILTER (error <> 'bad_json') AS n_bad_field
FROM request_messages m
JOIN parse_request_messages USING (message_id)
GROUP BY ALL
