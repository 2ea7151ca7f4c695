SELECT 'dep_delay' AS column_name, CAST(0.25 AS DOUBLE) AS p, quantile_cont(dep_delay::DOUBLE, 0.25) AS value FROM flights_raw
UNION ALL
SELECT 'dep_delay' AS column_name, CAST(0.5 AS DOUBLE) AS p, quantile_cont(dep_delay::DOUBLE, 0.5) AS value FROM flights_raw
UNION ALL
SELECT 'dep_delay' AS column_name, CAST(0.75 AS DOUBLE) AS p, quantile_cont(dep_delay::DOUBLE, 0.75) AS value FROM flights_raw
UNION ALL
SELECT 'dep_delay' AS column_name, CAST(0.9 AS DOUBLE) AS p, quantile_cont(dep_delay::DOUBLE, 0.9) AS value FROM flights_raw
UNION ALL
SELECT 'dep_delay' AS column_name, CAST(0.99 AS DOUBLE) AS p, quantile_cont(dep_delay::DOUBLE, 0.99) AS value FROM flights_raw
UNION ALL
SELECT 'arr_delay' AS column_name, CAST(0.25 AS DOUBLE) AS p, quantile_cont(arr_delay::DOUBLE, 0.25) AS value FROM flights_raw
UNION ALL
SELECT 'arr_delay' AS column_name, CAST(0.5 AS DOUBLE) AS p, quantile_cont(arr_delay::DOUBLE, 0.5) AS value FROM flights_raw
UNION ALL
SELECT 'arr_delay' AS column_name, CAST(0.75 AS DOUBLE) AS p, quantile_cont(arr_delay::DOUBLE, 0.75) AS value FROM flights_raw
UNION ALL
SELECT 'arr_delay' AS column_name, CAST(0.9 AS DOUBLE) AS p, quantile_cont(arr_delay::DOUBLE, 0.9) AS value FROM flights_raw
UNION ALL
SELECT 'arr_delay' AS column_name, CAST(0.99 AS DOUBLE) AS p, quantile_cont(arr_delay::DOUBLE, 0.99) AS value FROM flights_raw
UNION ALL
SELECT 'taxi_out' AS column_name, CAST(0.25 AS DOUBLE) AS p, quantile_cont(taxi_out::DOUBLE, 0.25) AS value FROM flights_raw
UNION ALL
SELECT 'taxi_out' AS column_name, CAST(0.5 AS DOUBLE) AS p, quantile_cont(taxi_out::DOUBLE, 0.5) AS value FROM flights_raw
UNION ALL
SELECT 'taxi_out' AS column_name, CAST(0.75 AS DOUBLE) AS p, quantile_cont(taxi_out::DOUBLE, 0.75) AS value FROM flights_raw
UNION ALL
SELECT 'taxi_out' AS column_name, CAST(0.9 AS DOUBLE) AS p, quantile_cont(taxi_out::DOUBLE, 0.9) AS value FROM flights_raw
UNION ALL
SELECT 'taxi_out' AS column_name, CAST(0.99 AS DOUBLE) AS p, quantile_cont(taxi_out::DOUBLE, 0.99) AS value FROM flights_raw
UNION ALL
SELECT 'taxi_in' AS column_name, CAST(0.25 AS DOUBLE) AS p, quantile_cont(taxi_in::DOUBLE, 0.25) AS value FROM flights_raw
UNION ALL
SELECT 'taxi_in' AS column_name, CAST(0.5 AS DOUBLE) AS p, quantile_cont(taxi_in::DOUBLE, 0.5) AS value FROM flights_raw
UNION ALL
SELECT 'taxi_in' AS column_name, CAST(0.75 AS DOUBLE) AS p, quantile_cont(taxi_in::DOUBLE, 0.75) AS value FROM flights_raw
UNION ALL
SELECT 'taxi_in' AS column_name, CAST(0.9 AS DOUBLE) AS p, quantile_cont(taxi_in::DOUBLE, 0.9) AS value FROM flights_raw
UNION ALL
SELECT 'taxi_in' AS column_name, CAST(0.99 AS DOUBLE) AS p, quantile_cont(taxi_in::DOUBLE, 0.99) AS value FROM flights_raw
