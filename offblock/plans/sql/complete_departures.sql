-- The departures with a delay and a scheduled duration, with their label.
-- uses: type_departures
SELECT *, (departure_delay_min >= 15)::BIGINT AS delay_label
FROM type_departures
WHERE departure_delay_min IS NOT NULL AND sched_elapsed_min IS NOT NULL
