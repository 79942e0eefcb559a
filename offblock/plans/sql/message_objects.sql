-- Each message once, with its payload as JSON if that is exactly one object. The two patterns
-- rule out what DuckDB reads although JSON forbids it: NaN, Infinity and trailing commas.
SELECT DISTINCT message_id, airport, sent_at,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
             AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
                                    '(?i)nan|inf|,\s*[]}]')
            THEN payload END::JSON AS body
FROM request_messages
