-- uses: flight_records
SELECT row_id, airport, carrier_code, flight_date, flight_number, tail_number, origin_airport,
       sched_arr_time, actual_arr_time, sched_elapsed_min, actual_elapsed_min,
       arrival_delay_min, wheels_on_time, taxi_in_min, delay_carrier_min, delay_weather_min,
       delay_nas_min, delay_security_min, delay_late_aircraft_min
FROM flight_records
WHERE table_name = 'arrivals'
