-- include: _clean_chain
SELECT c.fl_date, c.airline, c.airline_code, c.dot_code, c.fl_number, c.origin, c.origin_city, c.dest, c.dest_city, c.crs_dep_time, c.dep_time, CASE WHEN c.dep_delay < f.lo_dep_delay THEN f.lo_dep_delay WHEN c.dep_delay > f.hi_dep_delay THEN f.hi_dep_delay ELSE c.dep_delay END AS dep_delay, c.taxi_out, c.wheels_off, c.wheels_on, c.taxi_in, c.crs_arr_time, c.arr_time, CASE WHEN c.arr_delay < f.lo_arr_delay THEN f.lo_arr_delay WHEN c.arr_delay > f.hi_arr_delay THEN f.hi_arr_delay ELSE c.arr_delay END AS arr_delay, c.cancelled, c.diverted, c.crs_elapsed_time, c.elapsed_time, c.air_time, c.distance, c.delay_due_carrier, c.delay_due_weather, c.delay_due_nas, c.delay_due_security, c.delay_due_late_aircraft
FROM clean_flights c, (
    SELECT q1d - 1.5 * (q3d - q1d) AS lo_dep_delay, q3d + 1.5 * (q3d - q1d) AS hi_dep_delay,
           q1a - 1.5 * (q3a - q1a) AS lo_arr_delay, q3a + 1.5 * (q3a - q1a) AS hi_arr_delay
    FROM (SELECT quantile_cont(dep_delay, 0.25) AS q1d, quantile_cont(dep_delay, 0.75) AS q3d,
                 quantile_cont(arr_delay, 0.25) AS q1a, quantile_cont(arr_delay, 0.75) AS q3a FROM clean_flights)
) f
