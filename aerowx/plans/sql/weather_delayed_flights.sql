-- include: _clean_chain
SELECT fl_date, airline, origin_city, dest_city, crs_dep_time, dep_time, dep_delay, taxi_out, wheels_off,
    wheels_on, taxi_in, crs_arr_time, arr_time, arr_delay, air_time, cancelled, delay_due_carrier,
    delay_due_weather, delay_due_nas, delay_due_security, delay_due_late_aircraft
FROM top_flights WHERE delay_due_weather > 0
