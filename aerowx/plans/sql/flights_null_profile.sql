SELECT 'fl_date' AS column_name, CAST(count(*) FILTER (WHERE fl_date IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE fl_date IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE fl_date IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'airline' AS column_name, CAST(count(*) FILTER (WHERE airline IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE airline IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE airline IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'airline_dot' AS column_name, CAST(count(*) FILTER (WHERE airline_dot IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE airline_dot IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE airline_dot IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'airline_code' AS column_name, CAST(count(*) FILTER (WHERE airline_code IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE airline_code IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE airline_code IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'dot_code' AS column_name, CAST(count(*) FILTER (WHERE dot_code IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE dot_code IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE dot_code IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'fl_number' AS column_name, CAST(count(*) FILTER (WHERE fl_number IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE fl_number IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE fl_number IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'origin' AS column_name, CAST(count(*) FILTER (WHERE origin IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE origin IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE origin IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'origin_city' AS column_name, CAST(count(*) FILTER (WHERE origin_city IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE origin_city IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE origin_city IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'dest' AS column_name, CAST(count(*) FILTER (WHERE dest IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE dest IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE dest IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'dest_city' AS column_name, CAST(count(*) FILTER (WHERE dest_city IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE dest_city IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE dest_city IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'crs_dep_time' AS column_name, CAST(count(*) FILTER (WHERE crs_dep_time IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE crs_dep_time IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE crs_dep_time IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'dep_time' AS column_name, CAST(count(*) FILTER (WHERE dep_time IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE dep_time IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE dep_time IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'dep_delay' AS column_name, CAST(count(*) FILTER (WHERE dep_delay IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE dep_delay IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE dep_delay IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'taxi_out' AS column_name, CAST(count(*) FILTER (WHERE taxi_out IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE taxi_out IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE taxi_out IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'wheels_off' AS column_name, CAST(count(*) FILTER (WHERE wheels_off IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE wheels_off IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE wheels_off IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'wheels_on' AS column_name, CAST(count(*) FILTER (WHERE wheels_on IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE wheels_on IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE wheels_on IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'taxi_in' AS column_name, CAST(count(*) FILTER (WHERE taxi_in IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE taxi_in IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE taxi_in IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'crs_arr_time' AS column_name, CAST(count(*) FILTER (WHERE crs_arr_time IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE crs_arr_time IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE crs_arr_time IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'arr_time' AS column_name, CAST(count(*) FILTER (WHERE arr_time IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE arr_time IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE arr_time IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'arr_delay' AS column_name, CAST(count(*) FILTER (WHERE arr_delay IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE arr_delay IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE arr_delay IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'cancelled' AS column_name, CAST(count(*) FILTER (WHERE cancelled IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE cancelled IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE cancelled IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'cancellation_code' AS column_name, CAST(count(*) FILTER (WHERE cancellation_code IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE cancellation_code IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE cancellation_code IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'diverted' AS column_name, CAST(count(*) FILTER (WHERE diverted IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE diverted IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE diverted IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'crs_elapsed_time' AS column_name, CAST(count(*) FILTER (WHERE crs_elapsed_time IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE crs_elapsed_time IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE crs_elapsed_time IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'elapsed_time' AS column_name, CAST(count(*) FILTER (WHERE elapsed_time IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE elapsed_time IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE elapsed_time IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'air_time' AS column_name, CAST(count(*) FILTER (WHERE air_time IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE air_time IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE air_time IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'distance' AS column_name, CAST(count(*) FILTER (WHERE distance IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE distance IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE distance IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'delay_due_carrier' AS column_name, CAST(count(*) FILTER (WHERE delay_due_carrier IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE delay_due_carrier IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE delay_due_carrier IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'delay_due_weather' AS column_name, CAST(count(*) FILTER (WHERE delay_due_weather IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE delay_due_weather IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE delay_due_weather IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'delay_due_nas' AS column_name, CAST(count(*) FILTER (WHERE delay_due_nas IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE delay_due_nas IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE delay_due_nas IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'delay_due_security' AS column_name, CAST(count(*) FILTER (WHERE delay_due_security IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE delay_due_security IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE delay_due_security IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
UNION ALL
SELECT 'delay_due_late_aircraft' AS column_name, CAST(count(*) FILTER (WHERE delay_due_late_aircraft IS NULL) AS BIGINT) AS missing_count, coalesce(CASE WHEN count(*) > 0 THEN CAST(sign(count(*) FILTER (WHERE delay_due_late_aircraft IS NULL) * 100) * ((200 * abs(count(*) FILTER (WHERE delay_due_late_aircraft IS NULL) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END, 0.0) AS missing_pct FROM flights_raw
