-- include: _clean_chain
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'fl_date' AS column_name, 'date' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE fl_date IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE fl_date IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'airline' AS column_name, 'string' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE airline IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE airline IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'airline_dot' AS column_name, 'string' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE airline_dot IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE airline_dot IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'airline_code' AS column_name, 'string' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE airline_code IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE airline_code IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'dot_code' AS column_name, 'bigint' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE dot_code IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE dot_code IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'fl_number' AS column_name, 'bigint' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE fl_number IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE fl_number IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'origin' AS column_name, 'string' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE origin IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE origin IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'origin_city' AS column_name, 'string' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE origin_city IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE origin_city IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'dest' AS column_name, 'string' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE dest IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE dest IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'dest_city' AS column_name, 'string' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE dest_city IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE dest_city IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'crs_dep_time' AS column_name, 'bigint' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE crs_dep_time IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE crs_dep_time IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'dep_time' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE dep_time IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE dep_time IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'dep_delay' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE dep_delay IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE dep_delay IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'taxi_out' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE taxi_out IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE taxi_out IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'wheels_off' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE wheels_off IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE wheels_off IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'wheels_on' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE wheels_on IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE wheels_on IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'taxi_in' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE taxi_in IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE taxi_in IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'crs_arr_time' AS column_name, 'bigint' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE crs_arr_time IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE crs_arr_time IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'arr_time' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE arr_time IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE arr_time IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'arr_delay' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE arr_delay IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE arr_delay IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'cancelled' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE cancelled IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE cancelled IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'cancellation_code' AS column_name, 'string' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE cancellation_code IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE cancellation_code IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'diverted' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE diverted IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE diverted IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'crs_elapsed_time' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE crs_elapsed_time IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE crs_elapsed_time IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'elapsed_time' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE elapsed_time IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE elapsed_time IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'air_time' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE air_time IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE air_time IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'distance' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE distance IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE distance IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'delay_due_carrier' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE delay_due_carrier IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE delay_due_carrier IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'delay_due_weather' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE delay_due_weather IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE delay_due_weather IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'delay_due_nas' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE delay_due_nas IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE delay_due_nas IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'delay_due_security' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE delay_due_security IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE delay_due_security IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'flights_raw' AS table_name, 'delay_due_late_aircraft' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE delay_due_late_aircraft IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE delay_due_late_aircraft IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM top_flights
UNION ALL
SELECT 'raw' AS table_schema, 'weather_location_raw' AS table_name, 'location_id' AS column_name, 'bigint' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE location_id IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE location_id IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_sites
UNION ALL
SELECT 'raw' AS table_schema, 'weather_location_raw' AS table_name, 'latitude' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE latitude IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE latitude IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_sites
UNION ALL
SELECT 'raw' AS table_schema, 'weather_location_raw' AS table_name, 'longitude' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE longitude IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE longitude IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_sites
UNION ALL
SELECT 'raw' AS table_schema, 'weather_location_raw' AS table_name, 'elevation' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE elevation IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE elevation IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_sites
UNION ALL
SELECT 'raw' AS table_schema, 'weather_location_raw' AS table_name, 'utc_offset_seconds' AS column_name, 'bigint' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE utc_offset_seconds IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE utc_offset_seconds IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_sites
UNION ALL
SELECT 'raw' AS table_schema, 'weather_location_raw' AS table_name, 'timezone' AS column_name, 'string' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE timezone IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE timezone IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_sites
UNION ALL
SELECT 'raw' AS table_schema, 'weather_location_raw' AS table_name, 'timezone_abbreviation' AS column_name, 'string' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE timezone_abbreviation IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE timezone_abbreviation IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_sites
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'location_id' AS column_name, 'bigint' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE location_id IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE location_id IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'time' AS column_name, 'timestamp_ntz' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE time IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE time IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'temperature_2m' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE temperature_2m IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE temperature_2m IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'precipitation' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE precipitation IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE precipitation IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'rain' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE rain IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE rain IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'snowfall' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE snowfall IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE snowfall IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'weather_code' AS column_name, 'bigint' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE weather_code IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE weather_code IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'surface_pressure' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE surface_pressure IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE surface_pressure IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'cloud_cover' AS column_name, 'bigint' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE cloud_cover IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE cloud_cover IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'cloud_cover_low' AS column_name, 'bigint' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE cloud_cover_low IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE cloud_cover_low IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'wind_speed_10m' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE wind_speed_10m IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE wind_speed_10m IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'wind_speed_100m' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE wind_speed_100m IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE wind_speed_100m IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'wind_direction_10m' AS column_name, 'bigint' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE wind_direction_10m IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE wind_direction_10m IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'wind_direction_100m' AS column_name, 'bigint' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE wind_direction_100m IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE wind_direction_100m IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
UNION ALL
SELECT 'raw' AS table_schema, 'weather_hourly_raw' AS table_name, 'wind_gusts_10m' AS column_name, 'double' AS data_type,
    CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE wind_gusts_10m IS NULL) AS BIGINT) AS missing_count,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(((2000000 * count(*) FILTER (WHERE wind_gusts_10m IS NULL) + count(*)) // (2 * count(*))) AS DOUBLE) / 10000 END AS missing_pct
FROM weather_hourly
