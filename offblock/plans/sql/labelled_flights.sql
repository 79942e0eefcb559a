-- The complete departures of the study period, with their split.
-- uses: complete_departures
SELECT *, if(flight_date < DATE '2025-07-01', 'train', 'validation') AS split
FROM complete_departures
WHERE flight_date <= DATE '2025-08-26'
