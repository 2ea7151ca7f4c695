-- include: _clean_chain
SELECT 'dot_code' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE dot_code < q1 - 1.5 * (q3 - q1) OR dot_code > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(dot_code::DOUBLE, 0.25) AS q1, quantile_cont(dot_code::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'fl_number' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE fl_number < q1 - 1.5 * (q3 - q1) OR fl_number > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(fl_number::DOUBLE, 0.25) AS q1, quantile_cont(fl_number::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'crs_dep_time' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE crs_dep_time < q1 - 1.5 * (q3 - q1) OR crs_dep_time > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(crs_dep_time::DOUBLE, 0.25) AS q1, quantile_cont(crs_dep_time::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'dep_time' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE dep_time < q1 - 1.5 * (q3 - q1) OR dep_time > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(dep_time::DOUBLE, 0.25) AS q1, quantile_cont(dep_time::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'dep_delay' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE dep_delay < q1 - 1.5 * (q3 - q1) OR dep_delay > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(dep_delay::DOUBLE, 0.25) AS q1, quantile_cont(dep_delay::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'taxi_out' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE taxi_out < q1 - 1.5 * (q3 - q1) OR taxi_out > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(taxi_out::DOUBLE, 0.25) AS q1, quantile_cont(taxi_out::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'wheels_off' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE wheels_off < q1 - 1.5 * (q3 - q1) OR wheels_off > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(wheels_off::DOUBLE, 0.25) AS q1, quantile_cont(wheels_off::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'wheels_on' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE wheels_on < q1 - 1.5 * (q3 - q1) OR wheels_on > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(wheels_on::DOUBLE, 0.25) AS q1, quantile_cont(wheels_on::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'taxi_in' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE taxi_in < q1 - 1.5 * (q3 - q1) OR taxi_in > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(taxi_in::DOUBLE, 0.25) AS q1, quantile_cont(taxi_in::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'crs_arr_time' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE crs_arr_time < q1 - 1.5 * (q3 - q1) OR crs_arr_time > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(crs_arr_time::DOUBLE, 0.25) AS q1, quantile_cont(crs_arr_time::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'arr_time' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE arr_time < q1 - 1.5 * (q3 - q1) OR arr_time > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(arr_time::DOUBLE, 0.25) AS q1, quantile_cont(arr_time::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'arr_delay' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE arr_delay < q1 - 1.5 * (q3 - q1) OR arr_delay > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(arr_delay::DOUBLE, 0.25) AS q1, quantile_cont(arr_delay::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'cancelled' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE cancelled < q1 - 1.5 * (q3 - q1) OR cancelled > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(cancelled::DOUBLE, 0.25) AS q1, quantile_cont(cancelled::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'diverted' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE diverted < q1 - 1.5 * (q3 - q1) OR diverted > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(diverted::DOUBLE, 0.25) AS q1, quantile_cont(diverted::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'crs_elapsed_time' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE crs_elapsed_time < q1 - 1.5 * (q3 - q1) OR crs_elapsed_time > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(crs_elapsed_time::DOUBLE, 0.25) AS q1, quantile_cont(crs_elapsed_time::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'elapsed_time' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE elapsed_time < q1 - 1.5 * (q3 - q1) OR elapsed_time > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(elapsed_time::DOUBLE, 0.25) AS q1, quantile_cont(elapsed_time::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'air_time' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE air_time < q1 - 1.5 * (q3 - q1) OR air_time > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(air_time::DOUBLE, 0.25) AS q1, quantile_cont(air_time::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'distance' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE distance < q1 - 1.5 * (q3 - q1) OR distance > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(distance::DOUBLE, 0.25) AS q1, quantile_cont(distance::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'delay_due_carrier' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE delay_due_carrier < q1 - 1.5 * (q3 - q1) OR delay_due_carrier > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(delay_due_carrier::DOUBLE, 0.25) AS q1, quantile_cont(delay_due_carrier::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'delay_due_weather' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE delay_due_weather < q1 - 1.5 * (q3 - q1) OR delay_due_weather > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(delay_due_weather::DOUBLE, 0.25) AS q1, quantile_cont(delay_due_weather::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'delay_due_nas' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE delay_due_nas < q1 - 1.5 * (q3 - q1) OR delay_due_nas > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(delay_due_nas::DOUBLE, 0.25) AS q1, quantile_cont(delay_due_nas::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'delay_due_security' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE delay_due_security < q1 - 1.5 * (q3 - q1) OR delay_due_security > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(delay_due_security::DOUBLE, 0.25) AS q1, quantile_cont(delay_due_security::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'delay_due_late_aircraft' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE delay_due_late_aircraft < q1 - 1.5 * (q3 - q1) OR delay_due_late_aircraft > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(delay_due_late_aircraft::DOUBLE, 0.25) AS q1, quantile_cont(delay_due_late_aircraft::DOUBLE, 0.75) AS q3 FROM clean_flights)
