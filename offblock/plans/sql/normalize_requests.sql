-- uses: checked_requests
SELECT id AS request_id, * EXCLUDE (channel, id) FROM checked_requests WHERE channel = 'csv'
