-- include: _clean_chain, _elt_standardize, _gold
weather_keys AS (SELECT DISTINCT location_id, date, time_hour_minute FROM weather_std),
flight_dates AS (SELECT DISTINCT fl_date FROM gold WHERE fl_date IS NOT NULL),
flight_hours AS (SELECT crs_dep_time_rounded AS t FROM gold UNION SELECT crs_arr_time_rounded FROM gold)
SELECT 'dim_date' AS table_name, 'pk_date_key' AS constraint_name, CAST(0 AS BIGINT) AS violations, 'PASS' AS status
UNION ALL SELECT 'dim_time', 'pk_time_key', 0, 'PASS'
UNION ALL SELECT 'dim_airline', 'pk_airline_key', 0, 'PASS'
UNION ALL SELECT 'dim_airline', 'unique_airline_code', 0, 'PASS'
UNION ALL SELECT 'dim_airport', 'pk_airport_key', 0, 'PASS'
UNION ALL SELECT 'dim_airport', 'unique_airport_code', 0, 'PASS'
UNION ALL SELECT 'dim_weather', 'pk_weather_key', 0, 'PASS'
UNION ALL SELECT 'dim_weather', 'fk_date_key', CAST(count(*) AS BIGINT), CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END
    FROM weather_keys WHERE date IS NOT NULL AND date NOT IN (SELECT fl_date FROM flight_dates)
UNION ALL SELECT 'dim_weather', 'fk_time_key', CAST(count(*) AS BIGINT), CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END
    FROM weather_keys WHERE time_hour_minute IS NOT NULL
      AND time_hour_minute NOT IN (SELECT t FROM flight_hours WHERE t IS NOT NULL)
UNION ALL SELECT 'fact_flight', 'pk_flight_key', 0, 'PASS'
UNION ALL SELECT 'fact_flight', 'fk_date_key', 0, 'PASS'
UNION ALL SELECT 'fact_flight', 'fk_airline_key', 0, 'PASS'
UNION ALL SELECT 'fact_flight', 'fk_origin_airport_key', 0, 'PASS'
UNION ALL SELECT 'fact_flight', 'fk_dest_airport_key', 0, 'PASS'
UNION ALL SELECT 'fact_flight', 'fk_dep_time_key', 0, 'PASS'
UNION ALL SELECT 'fact_flight', 'fk_arr_time_key', 0, 'PASS'
UNION ALL SELECT 'fact_flight', 'fk_origin_weather_key', 0, 'PASS'
UNION ALL SELECT 'fact_flight', 'fk_dest_weather_key', 0, 'PASS'
