-- uses: timed_records
SELECT d.row_id, d.departure_delay_min, a.row_id AS arrival_row_id, a.origin_airport,
       a.arrival_delay_min, date_diff('minute', a.sched_local, d.sched_local) AS ground_min
FROM (SELECT * FROM timed_records WHERE table_name = 'departures') d
LEFT JOIN (SELECT * FROM timed_records WHERE table_name = 'arrivals') a
  ON a.airport = d.airport AND a.tail_number = d.tail_number AND a.sched_local < d.sched_local
QUALIFY row_number() OVER (PARTITION BY d.row_id ORDER BY a.sched_local DESC, a.row_id DESC) = 1
