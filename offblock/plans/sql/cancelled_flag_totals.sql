-- uses: normalize_requests
SELECT airport, flight_date, count(*) AS n_rows, count(flag) AS n_flagged,
       coalesce(sum(flag), 0)::BIGINT AS n_cancelled
FROM normalize_requests
JOIN (SELECT request_id,
             nullif(regexp_extract(is_cancelled,
                 '^[\pZ\t-\r\x85]*([+-]?\d{1,9})(\.0+)?[\pZ\t-\r\x85]*$', 1), '')::BIGINT AS flag
      FROM flight_requests) USING (request_id)
WHERE flight_date IS NOT NULL
GROUP BY airport, flight_date
