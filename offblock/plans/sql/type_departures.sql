-- uses: flight_records
SELECT row_id, airport, carrier_code, flight_date, flight_number, tail_number, dest_airport,
       sched_dep_time, actual_dep_time, sched_elapsed_min, actual_elapsed_min,
       departure_delay_min, wheels_off_time, taxi_out_min, delay_carrier_min, delay_weather_min,
       delay_nas_min, delay_security_min, delay_late_aircraft_min
FROM flight_records
WHERE table_name = 'departures'
