-- uses: message_objects, checked_requests
SELECT message_id, m.airport, r.* EXCLUDE (channel, id, airport, error),
       if(body IS NULL, 'bad_json', r.error) AS error
FROM message_objects m
LEFT JOIN checked_requests r ON r.channel = 'json' AND r.id = m.message_id
