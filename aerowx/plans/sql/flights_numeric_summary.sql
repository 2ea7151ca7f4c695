SELECT 'dot_code' AS column_name, CAST(count(dot_code) AS BIGINT) AS count, avg(dot_code::DOUBLE) AS mean,
    CASE WHEN count(dot_code) >= 2 THEN stddev_samp(dot_code::DOUBLE) END AS std, min(dot_code)::DOUBLE AS min,
    quantile_cont(dot_code::DOUBLE, 0.25) AS q25, quantile_cont(dot_code::DOUBLE, 0.5) AS q50,
    quantile_cont(dot_code::DOUBLE, 0.75) AS q75, max(dot_code)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'fl_number' AS column_name, CAST(count(fl_number) AS BIGINT) AS count, avg(fl_number::DOUBLE) AS mean,
    CASE WHEN count(fl_number) >= 2 THEN stddev_samp(fl_number::DOUBLE) END AS std, min(fl_number)::DOUBLE AS min,
    quantile_cont(fl_number::DOUBLE, 0.25) AS q25, quantile_cont(fl_number::DOUBLE, 0.5) AS q50,
    quantile_cont(fl_number::DOUBLE, 0.75) AS q75, max(fl_number)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'crs_dep_time' AS column_name, CAST(count(crs_dep_time) AS BIGINT) AS count, avg(crs_dep_time::DOUBLE) AS mean,
    CASE WHEN count(crs_dep_time) >= 2 THEN stddev_samp(crs_dep_time::DOUBLE) END AS std, min(crs_dep_time)::DOUBLE AS min,
    quantile_cont(crs_dep_time::DOUBLE, 0.25) AS q25, quantile_cont(crs_dep_time::DOUBLE, 0.5) AS q50,
    quantile_cont(crs_dep_time::DOUBLE, 0.75) AS q75, max(crs_dep_time)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'dep_time' AS column_name, CAST(count(dep_time) AS BIGINT) AS count, avg(dep_time::DOUBLE) AS mean,
    CASE WHEN count(dep_time) >= 2 THEN stddev_samp(dep_time::DOUBLE) END AS std, min(dep_time)::DOUBLE AS min,
    quantile_cont(dep_time::DOUBLE, 0.25) AS q25, quantile_cont(dep_time::DOUBLE, 0.5) AS q50,
    quantile_cont(dep_time::DOUBLE, 0.75) AS q75, max(dep_time)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'dep_delay' AS column_name, CAST(count(dep_delay) AS BIGINT) AS count, avg(dep_delay::DOUBLE) AS mean,
    CASE WHEN count(dep_delay) >= 2 THEN stddev_samp(dep_delay::DOUBLE) END AS std, min(dep_delay)::DOUBLE AS min,
    quantile_cont(dep_delay::DOUBLE, 0.25) AS q25, quantile_cont(dep_delay::DOUBLE, 0.5) AS q50,
    quantile_cont(dep_delay::DOUBLE, 0.75) AS q75, max(dep_delay)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'taxi_out' AS column_name, CAST(count(taxi_out) AS BIGINT) AS count, avg(taxi_out::DOUBLE) AS mean,
    CASE WHEN count(taxi_out) >= 2 THEN stddev_samp(taxi_out::DOUBLE) END AS std, min(taxi_out)::DOUBLE AS min,
    quantile_cont(taxi_out::DOUBLE, 0.25) AS q25, quantile_cont(taxi_out::DOUBLE, 0.5) AS q50,
    quantile_cont(taxi_out::DOUBLE, 0.75) AS q75, max(taxi_out)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'wheels_off' AS column_name, CAST(count(wheels_off) AS BIGINT) AS count, avg(wheels_off::DOUBLE) AS mean,
    CASE WHEN count(wheels_off) >= 2 THEN stddev_samp(wheels_off::DOUBLE) END AS std, min(wheels_off)::DOUBLE AS min,
    quantile_cont(wheels_off::DOUBLE, 0.25) AS q25, quantile_cont(wheels_off::DOUBLE, 0.5) AS q50,
    quantile_cont(wheels_off::DOUBLE, 0.75) AS q75, max(wheels_off)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'wheels_on' AS column_name, CAST(count(wheels_on) AS BIGINT) AS count, avg(wheels_on::DOUBLE) AS mean,
    CASE WHEN count(wheels_on) >= 2 THEN stddev_samp(wheels_on::DOUBLE) END AS std, min(wheels_on)::DOUBLE AS min,
    quantile_cont(wheels_on::DOUBLE, 0.25) AS q25, quantile_cont(wheels_on::DOUBLE, 0.5) AS q50,
    quantile_cont(wheels_on::DOUBLE, 0.75) AS q75, max(wheels_on)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'taxi_in' AS column_name, CAST(count(taxi_in) AS BIGINT) AS count, avg(taxi_in::DOUBLE) AS mean,
    CASE WHEN count(taxi_in) >= 2 THEN stddev_samp(taxi_in::DOUBLE) END AS std, min(taxi_in)::DOUBLE AS min,
    quantile_cont(taxi_in::DOUBLE, 0.25) AS q25, quantile_cont(taxi_in::DOUBLE, 0.5) AS q50,
    quantile_cont(taxi_in::DOUBLE, 0.75) AS q75, max(taxi_in)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'crs_arr_time' AS column_name, CAST(count(crs_arr_time) AS BIGINT) AS count, avg(crs_arr_time::DOUBLE) AS mean,
    CASE WHEN count(crs_arr_time) >= 2 THEN stddev_samp(crs_arr_time::DOUBLE) END AS std, min(crs_arr_time)::DOUBLE AS min,
    quantile_cont(crs_arr_time::DOUBLE, 0.25) AS q25, quantile_cont(crs_arr_time::DOUBLE, 0.5) AS q50,
    quantile_cont(crs_arr_time::DOUBLE, 0.75) AS q75, max(crs_arr_time)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'arr_time' AS column_name, CAST(count(arr_time) AS BIGINT) AS count, avg(arr_time::DOUBLE) AS mean,
    CASE WHEN count(arr_time) >= 2 THEN stddev_samp(arr_time::DOUBLE) END AS std, min(arr_time)::DOUBLE AS min,
    quantile_cont(arr_time::DOUBLE, 0.25) AS q25, quantile_cont(arr_time::DOUBLE, 0.5) AS q50,
    quantile_cont(arr_time::DOUBLE, 0.75) AS q75, max(arr_time)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'arr_delay' AS column_name, CAST(count(arr_delay) AS BIGINT) AS count, avg(arr_delay::DOUBLE) AS mean,
    CASE WHEN count(arr_delay) >= 2 THEN stddev_samp(arr_delay::DOUBLE) END AS std, min(arr_delay)::DOUBLE AS min,
    quantile_cont(arr_delay::DOUBLE, 0.25) AS q25, quantile_cont(arr_delay::DOUBLE, 0.5) AS q50,
    quantile_cont(arr_delay::DOUBLE, 0.75) AS q75, max(arr_delay)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'cancelled' AS column_name, CAST(count(cancelled) AS BIGINT) AS count, avg(cancelled::DOUBLE) AS mean,
    CASE WHEN count(cancelled) >= 2 THEN stddev_samp(cancelled::DOUBLE) END AS std, min(cancelled)::DOUBLE AS min,
    quantile_cont(cancelled::DOUBLE, 0.25) AS q25, quantile_cont(cancelled::DOUBLE, 0.5) AS q50,
    quantile_cont(cancelled::DOUBLE, 0.75) AS q75, max(cancelled)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'diverted' AS column_name, CAST(count(diverted) AS BIGINT) AS count, avg(diverted::DOUBLE) AS mean,
    CASE WHEN count(diverted) >= 2 THEN stddev_samp(diverted::DOUBLE) END AS std, min(diverted)::DOUBLE AS min,
    quantile_cont(diverted::DOUBLE, 0.25) AS q25, quantile_cont(diverted::DOUBLE, 0.5) AS q50,
    quantile_cont(diverted::DOUBLE, 0.75) AS q75, max(diverted)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'crs_elapsed_time' AS column_name, CAST(count(crs_elapsed_time) AS BIGINT) AS count, avg(crs_elapsed_time::DOUBLE) AS mean,
    CASE WHEN count(crs_elapsed_time) >= 2 THEN stddev_samp(crs_elapsed_time::DOUBLE) END AS std, min(crs_elapsed_time)::DOUBLE AS min,
    quantile_cont(crs_elapsed_time::DOUBLE, 0.25) AS q25, quantile_cont(crs_elapsed_time::DOUBLE, 0.5) AS q50,
    quantile_cont(crs_elapsed_time::DOUBLE, 0.75) AS q75, max(crs_elapsed_time)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'elapsed_time' AS column_name, CAST(count(elapsed_time) AS BIGINT) AS count, avg(elapsed_time::DOUBLE) AS mean,
    CASE WHEN count(elapsed_time) >= 2 THEN stddev_samp(elapsed_time::DOUBLE) END AS std, min(elapsed_time)::DOUBLE AS min,
    quantile_cont(elapsed_time::DOUBLE, 0.25) AS q25, quantile_cont(elapsed_time::DOUBLE, 0.5) AS q50,
    quantile_cont(elapsed_time::DOUBLE, 0.75) AS q75, max(elapsed_time)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'air_time' AS column_name, CAST(count(air_time) AS BIGINT) AS count, avg(air_time::DOUBLE) AS mean,
    CASE WHEN count(air_time) >= 2 THEN stddev_samp(air_time::DOUBLE) END AS std, min(air_time)::DOUBLE AS min,
    quantile_cont(air_time::DOUBLE, 0.25) AS q25, quantile_cont(air_time::DOUBLE, 0.5) AS q50,
    quantile_cont(air_time::DOUBLE, 0.75) AS q75, max(air_time)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'distance' AS column_name, CAST(count(distance) AS BIGINT) AS count, avg(distance::DOUBLE) AS mean,
    CASE WHEN count(distance) >= 2 THEN stddev_samp(distance::DOUBLE) END AS std, min(distance)::DOUBLE AS min,
    quantile_cont(distance::DOUBLE, 0.25) AS q25, quantile_cont(distance::DOUBLE, 0.5) AS q50,
    quantile_cont(distance::DOUBLE, 0.75) AS q75, max(distance)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'delay_due_carrier' AS column_name, CAST(count(delay_due_carrier) AS BIGINT) AS count, avg(delay_due_carrier::DOUBLE) AS mean,
    CASE WHEN count(delay_due_carrier) >= 2 THEN stddev_samp(delay_due_carrier::DOUBLE) END AS std, min(delay_due_carrier)::DOUBLE AS min,
    quantile_cont(delay_due_carrier::DOUBLE, 0.25) AS q25, quantile_cont(delay_due_carrier::DOUBLE, 0.5) AS q50,
    quantile_cont(delay_due_carrier::DOUBLE, 0.75) AS q75, max(delay_due_carrier)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'delay_due_weather' AS column_name, CAST(count(delay_due_weather) AS BIGINT) AS count, avg(delay_due_weather::DOUBLE) AS mean,
    CASE WHEN count(delay_due_weather) >= 2 THEN stddev_samp(delay_due_weather::DOUBLE) END AS std, min(delay_due_weather)::DOUBLE AS min,
    quantile_cont(delay_due_weather::DOUBLE, 0.25) AS q25, quantile_cont(delay_due_weather::DOUBLE, 0.5) AS q50,
    quantile_cont(delay_due_weather::DOUBLE, 0.75) AS q75, max(delay_due_weather)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'delay_due_nas' AS column_name, CAST(count(delay_due_nas) AS BIGINT) AS count, avg(delay_due_nas::DOUBLE) AS mean,
    CASE WHEN count(delay_due_nas) >= 2 THEN stddev_samp(delay_due_nas::DOUBLE) END AS std, min(delay_due_nas)::DOUBLE AS min,
    quantile_cont(delay_due_nas::DOUBLE, 0.25) AS q25, quantile_cont(delay_due_nas::DOUBLE, 0.5) AS q50,
    quantile_cont(delay_due_nas::DOUBLE, 0.75) AS q75, max(delay_due_nas)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'delay_due_security' AS column_name, CAST(count(delay_due_security) AS BIGINT) AS count, avg(delay_due_security::DOUBLE) AS mean,
    CASE WHEN count(delay_due_security) >= 2 THEN stddev_samp(delay_due_security::DOUBLE) END AS std, min(delay_due_security)::DOUBLE AS min,
    quantile_cont(delay_due_security::DOUBLE, 0.25) AS q25, quantile_cont(delay_due_security::DOUBLE, 0.5) AS q50,
    quantile_cont(delay_due_security::DOUBLE, 0.75) AS q75, max(delay_due_security)::DOUBLE AS max FROM flights_raw
UNION ALL
SELECT 'delay_due_late_aircraft' AS column_name, CAST(count(delay_due_late_aircraft) AS BIGINT) AS count, avg(delay_due_late_aircraft::DOUBLE) AS mean,
    CASE WHEN count(delay_due_late_aircraft) >= 2 THEN stddev_samp(delay_due_late_aircraft::DOUBLE) END AS std, min(delay_due_late_aircraft)::DOUBLE AS min,
    quantile_cont(delay_due_late_aircraft::DOUBLE, 0.25) AS q25, quantile_cont(delay_due_late_aircraft::DOUBLE, 0.5) AS q50,
    quantile_cont(delay_due_late_aircraft::DOUBLE, 0.75) AS q75, max(delay_due_late_aircraft)::DOUBLE AS max FROM flights_raw
