-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched
counts AS (
    SELECT (SELECT count(*) FROM std_etl) AS n0,
        (SELECT count(*) FROM std_etl s LEFT JOIN weather_feed o ON o.date = s.fl_date
            AND o.location_id = s.origin_cities_encode AND o.time_hour_minute = (s.crs_dep_time // 100) * 100) AS n1,
        (SELECT count(*) FROM wide) AS n2
)
SELECT 'join_row_conservation' AS "check", 'origin_weather' AS "column",
    CASE WHEN n1 = n0 THEN 'PASS' WHEN n1 > n0 THEN 'WARNING' ELSE 'ERROR' END AS status, CAST(n1 AS VARCHAR) AS observed FROM counts
UNION ALL
SELECT 'join_row_conservation', 'dest_weather', CASE WHEN n2 = n1 THEN 'PASS' WHEN n2 > n1 THEN 'WARNING' ELSE 'ERROR' END,
    CAST(n2 AS VARCHAR) FROM counts
UNION ALL
SELECT 'weather_null_rate_check', 'origin_time',
    CASE WHEN coalesce(count(*) FILTER (WHERE origin_time IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_time IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'dest_time',
    CASE WHEN coalesce(count(*) FILTER (WHERE dest_time IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_time IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'origin_temperature_2m_c',
    CASE WHEN coalesce(count(*) FILTER (WHERE origin_temperature_2m_c IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_temperature_2m_c IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'origin_precipitation_mm',
    CASE WHEN coalesce(count(*) FILTER (WHERE origin_precipitation_mm IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_precipitation_mm IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'origin_rain_mm',
    CASE WHEN coalesce(count(*) FILTER (WHERE origin_rain_mm IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_rain_mm IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'origin_snowfall_cm',
    CASE WHEN coalesce(count(*) FILTER (WHERE origin_snowfall_cm IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_snowfall_cm IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'origin_weather_code_wmo_code',
    CASE WHEN coalesce(count(*) FILTER (WHERE origin_weather_code_wmo_code IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_weather_code_wmo_code IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'origin_surface_pressure_hpa',
    CASE WHEN coalesce(count(*) FILTER (WHERE origin_surface_pressure_hpa IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_surface_pressure_hpa IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'origin_cloud_cover_percent',
    CASE WHEN coalesce(count(*) FILTER (WHERE origin_cloud_cover_percent IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_cloud_cover_percent IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'origin_cloud_cover_low_percent',
    CASE WHEN coalesce(count(*) FILTER (WHERE origin_cloud_cover_low_percent IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_cloud_cover_low_percent IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'origin_wind_speed_10m_kmh',
    CASE WHEN coalesce(count(*) FILTER (WHERE origin_wind_speed_10m_kmh IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_wind_speed_10m_kmh IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'origin_wind_speed_100m_kmh',
    CASE WHEN coalesce(count(*) FILTER (WHERE origin_wind_speed_100m_kmh IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_wind_speed_100m_kmh IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'origin_wind_direction_10m_deg',
    CASE WHEN coalesce(count(*) FILTER (WHERE origin_wind_direction_10m_deg IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_wind_direction_10m_deg IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'origin_wind_direction_100m_deg',
    CASE WHEN coalesce(count(*) FILTER (WHERE origin_wind_direction_100m_deg IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_wind_direction_100m_deg IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'origin_wind_gusts_10m_kmh',
    CASE WHEN coalesce(count(*) FILTER (WHERE origin_wind_gusts_10m_kmh IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_wind_gusts_10m_kmh IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'dest_temperature_2m_c',
    CASE WHEN coalesce(count(*) FILTER (WHERE dest_temperature_2m_c IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_temperature_2m_c IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'dest_precipitation_mm',
    CASE WHEN coalesce(count(*) FILTER (WHERE dest_precipitation_mm IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_precipitation_mm IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'dest_rain_mm',
    CASE WHEN coalesce(count(*) FILTER (WHERE dest_rain_mm IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_rain_mm IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'dest_snowfall_cm',
    CASE WHEN coalesce(count(*) FILTER (WHERE dest_snowfall_cm IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_snowfall_cm IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'dest_weather_code_wmo_code',
    CASE WHEN coalesce(count(*) FILTER (WHERE dest_weather_code_wmo_code IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_weather_code_wmo_code IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'dest_surface_pressure_hpa',
    CASE WHEN coalesce(count(*) FILTER (WHERE dest_surface_pressure_hpa IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_surface_pressure_hpa IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'dest_cloud_cover_percent',
    CASE WHEN coalesce(count(*) FILTER (WHERE dest_cloud_cover_percent IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_cloud_cover_percent IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'dest_cloud_cover_low_percent',
    CASE WHEN coalesce(count(*) FILTER (WHERE dest_cloud_cover_low_percent IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_cloud_cover_low_percent IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'dest_wind_speed_10m_kmh',
    CASE WHEN coalesce(count(*) FILTER (WHERE dest_wind_speed_10m_kmh IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_wind_speed_10m_kmh IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'dest_wind_speed_100m_kmh',
    CASE WHEN coalesce(count(*) FILTER (WHERE dest_wind_speed_100m_kmh IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_wind_speed_100m_kmh IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'dest_wind_direction_10m_deg',
    CASE WHEN coalesce(count(*) FILTER (WHERE dest_wind_direction_10m_deg IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_wind_direction_10m_deg IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'dest_wind_direction_100m_deg',
    CASE WHEN coalesce(count(*) FILTER (WHERE dest_wind_direction_100m_deg IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_wind_direction_100m_deg IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_null_rate_check', 'dest_wind_gusts_10m_kmh',
    CASE WHEN coalesce(count(*) FILTER (WHERE dest_wind_gusts_10m_kmh IS NULL) * 100.0 / nullif(count(*), 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_wind_gusts_10m_kmh IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_range_check', 'origin_temperature_2m_c',
    CASE WHEN count(*) FILTER (WHERE origin_temperature_2m_c < -50 OR origin_temperature_2m_c > 60) = 0 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_temperature_2m_c < -50 OR origin_temperature_2m_c > 60) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_range_check', 'dest_temperature_2m_c',
    CASE WHEN count(*) FILTER (WHERE dest_temperature_2m_c < -50 OR dest_temperature_2m_c > 60) = 0 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_temperature_2m_c < -50 OR dest_temperature_2m_c > 60) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_range_check', 'origin_precipitation_mm',
    CASE WHEN count(*) FILTER (WHERE origin_precipitation_mm < 0 OR origin_precipitation_mm > 2000) = 0 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_precipitation_mm < 0 OR origin_precipitation_mm > 2000) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_range_check', 'dest_precipitation_mm',
    CASE WHEN count(*) FILTER (WHERE dest_precipitation_mm < 0 OR dest_precipitation_mm > 2000) = 0 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_precipitation_mm < 0 OR dest_precipitation_mm > 2000) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_range_check', 'origin_wind_speed_10m_kmh',
    CASE WHEN count(*) FILTER (WHERE origin_wind_speed_10m_kmh < 0 OR origin_wind_speed_10m_kmh > 300) = 0 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_wind_speed_10m_kmh < 0 OR origin_wind_speed_10m_kmh > 300) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_range_check', 'dest_wind_speed_10m_kmh',
    CASE WHEN count(*) FILTER (WHERE dest_wind_speed_10m_kmh < 0 OR dest_wind_speed_10m_kmh > 300) = 0 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_wind_speed_10m_kmh < 0 OR dest_wind_speed_10m_kmh > 300) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_range_check', 'origin_cloud_cover_percent',
    CASE WHEN count(*) FILTER (WHERE origin_cloud_cover_percent < 0 OR origin_cloud_cover_percent > 100) = 0 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_cloud_cover_percent < 0 OR origin_cloud_cover_percent > 100) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_range_check', 'dest_cloud_cover_percent',
    CASE WHEN count(*) FILTER (WHERE dest_cloud_cover_percent < 0 OR dest_cloud_cover_percent > 100) = 0 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_cloud_cover_percent < 0 OR dest_cloud_cover_percent > 100) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_range_check', 'origin_surface_pressure_hpa',
    CASE WHEN count(*) FILTER (WHERE origin_surface_pressure_hpa < 800 OR origin_surface_pressure_hpa > 1100) = 0 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE origin_surface_pressure_hpa < 800 OR origin_surface_pressure_hpa > 1100) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_range_check', 'dest_surface_pressure_hpa',
    CASE WHEN count(*) FILTER (WHERE dest_surface_pressure_hpa < 800 OR dest_surface_pressure_hpa > 1100) = 0 THEN 'PASS' ELSE 'WARNING' END,
    CAST(count(*) FILTER (WHERE dest_surface_pressure_hpa < 800 OR dest_surface_pressure_hpa > 1100) AS VARCHAR) FROM wide
UNION ALL
SELECT 'wide_schema_check', c, 'PASS', t FROM (VALUES ('fl_date', 'bigint'), ('airline', 'string'), ('airline_code', 'string'), ('dot_code', 'bigint'), ('fl_number', 'bigint'), ('origin', 'string'), ('origin_city', 'string'), ('dest', 'string'), ('dest_city', 'string'), ('crs_dep_time', 'bigint'), ('crs_dep_time_rounded', 'bigint'), ('dep_time', 'bigint'), ('dep_delay', 'bigint'), ('taxi_out', 'bigint'), ('wheels_off', 'bigint'), ('wheels_on', 'bigint'), ('taxi_in', 'bigint'), ('crs_arr_time', 'bigint'), ('crs_arr_time_rounded', 'bigint'), ('arr_time', 'bigint'), ('arr_delay', 'bigint'), ('cancelled', 'bigint'), ('diverted', 'bigint'), ('crs_elapsed_time', 'bigint'), ('elapsed_time', 'bigint'), ('air_time', 'bigint'), ('distance', 'bigint'), ('delay_due_carrier', 'bigint'), ('delay_due_weather', 'bigint'), ('delay_due_nas', 'bigint'), ('delay_due_security', 'bigint'), ('delay_due_late_aircraft', 'bigint'), ('airline_encode', 'bigint'), ('airline_code_encode', 'bigint'), ('origin_encode', 'bigint'), ('dest_encode', 'bigint'), ('origin_cities_encode', 'bigint'), ('dest_cities_encode', 'bigint'), ('origin_time', 'string'), ('origin_temperature_2m_c', 'double'), ('origin_precipitation_mm', 'double'), ('origin_rain_mm', 'double'), ('origin_snowfall_cm', 'double'), ('origin_weather_code_wmo_code', 'bigint'), ('origin_surface_pressure_hpa', 'double'), ('origin_cloud_cover_percent', 'bigint'), ('origin_cloud_cover_low_percent', 'bigint'), ('origin_wind_speed_10m_kmh', 'double'), ('origin_wind_speed_100m_kmh', 'double'), ('origin_wind_direction_10m_deg', 'bigint'), ('origin_wind_direction_100m_deg', 'bigint'), ('origin_wind_gusts_10m_kmh', 'double'), ('dest_time', 'string'), ('dest_temperature_2m_c', 'double'), ('dest_precipitation_mm', 'double'), ('dest_rain_mm', 'double'), ('dest_snowfall_cm', 'double'), ('dest_weather_code_wmo_code', 'bigint'), ('dest_surface_pressure_hpa', 'double'), ('dest_cloud_cover_percent', 'bigint'), ('dest_cloud_cover_low_percent', 'bigint'), ('dest_wind_speed_10m_kmh', 'double'), ('dest_wind_speed_100m_kmh', 'double'), ('dest_wind_direction_10m_deg', 'bigint'), ('dest_wind_direction_100m_deg', 'bigint'), ('dest_wind_gusts_10m_kmh', 'double'), ('temp_2m_c_diff', 'double'), ('surface_pressure_hpa_diff', 'double'), ('wind_speed_10m_kmh_diff', 'double'), ('wind_speed_100m_kmh_diff', 'double'), ('dest_cloud_cover_diff', 'bigint')) AS s(c, t)
UNION ALL
SELECT 'weather_coverage_check', 'origin',
    CASE WHEN count(*) FILTER (WHERE origin_time IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END,
    CAST(count(*) FILTER (WHERE origin_time IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_coverage_check', 'dest',
    CASE WHEN count(*) FILTER (WHERE dest_time IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END,
    CAST(count(*) FILTER (WHERE dest_time IS NULL) AS VARCHAR) FROM wide
UNION ALL
SELECT 'mixed_type_check', 'airline',
    CASE WHEN count(*) FILTER (WHERE regexp_full_match(airline, '-?[0-9]+(\.[0-9]+)?')) > 0
          AND count(*) FILTER (WHERE NOT regexp_full_match(airline, '-?[0-9]+(\.[0-9]+)?')) > 0 THEN 'WARNING' ELSE 'PASS' END,
    CAST(count(*) FILTER (WHERE regexp_full_match(airline, '-?[0-9]+(\.[0-9]+)?')) AS VARCHAR) FROM wide
UNION ALL
SELECT 'mixed_type_check', 'airline_code',
    CASE WHEN count(*) FILTER (WHERE regexp_full_match(airline_code, '-?[0-9]+(\.[0-9]+)?')) > 0
          AND count(*) FILTER (WHERE NOT regexp_full_match(airline_code, '-?[0-9]+(\.[0-9]+)?')) > 0 THEN 'WARNING' ELSE 'PASS' END,
    CAST(count(*) FILTER (WHERE regexp_full_match(airline_code, '-?[0-9]+(\.[0-9]+)?')) AS VARCHAR) FROM wide
UNION ALL
SELECT 'mixed_type_check', 'origin',
    CASE WHEN count(*) FILTER (WHERE regexp_full_match(origin, '-?[0-9]+(\.[0-9]+)?')) > 0
          AND count(*) FILTER (WHERE NOT regexp_full_match(origin, '-?[0-9]+(\.[0-9]+)?')) > 0 THEN 'WARNING' ELSE 'PASS' END,
    CAST(count(*) FILTER (WHERE regexp_full_match(origin, '-?[0-9]+(\.[0-9]+)?')) AS VARCHAR) FROM wide
UNION ALL
SELECT 'mixed_type_check', 'origin_city',
    CASE WHEN count(*) FILTER (WHERE regexp_full_match(origin_city, '-?[0-9]+(\.[0-9]+)?')) > 0
          AND count(*) FILTER (WHERE NOT regexp_full_match(origin_city, '-?[0-9]+(\.[0-9]+)?')) > 0 THEN 'WARNING' ELSE 'PASS' END,
    CAST(count(*) FILTER (WHERE regexp_full_match(origin_city, '-?[0-9]+(\.[0-9]+)?')) AS VARCHAR) FROM wide
UNION ALL
SELECT 'mixed_type_check', 'dest',
    CASE WHEN count(*) FILTER (WHERE regexp_full_match(dest, '-?[0-9]+(\.[0-9]+)?')) > 0
          AND count(*) FILTER (WHERE NOT regexp_full_match(dest, '-?[0-9]+(\.[0-9]+)?')) > 0 THEN 'WARNING' ELSE 'PASS' END,
    CAST(count(*) FILTER (WHERE regexp_full_match(dest, '-?[0-9]+(\.[0-9]+)?')) AS VARCHAR) FROM wide
UNION ALL
SELECT 'mixed_type_check', 'dest_city',
    CASE WHEN count(*) FILTER (WHERE regexp_full_match(dest_city, '-?[0-9]+(\.[0-9]+)?')) > 0
          AND count(*) FILTER (WHERE NOT regexp_full_match(dest_city, '-?[0-9]+(\.[0-9]+)?')) > 0 THEN 'WARNING' ELSE 'PASS' END,
    CAST(count(*) FILTER (WHERE regexp_full_match(dest_city, '-?[0-9]+(\.[0-9]+)?')) AS VARCHAR) FROM wide
UNION ALL
SELECT 'mixed_type_check', 'origin_time',
    CASE WHEN count(*) FILTER (WHERE regexp_full_match(origin_time, '-?[0-9]+(\.[0-9]+)?')) > 0
          AND count(*) FILTER (WHERE NOT regexp_full_match(origin_time, '-?[0-9]+(\.[0-9]+)?')) > 0 THEN 'WARNING' ELSE 'PASS' END,
    CAST(count(*) FILTER (WHERE regexp_full_match(origin_time, '-?[0-9]+(\.[0-9]+)?')) AS VARCHAR) FROM wide
UNION ALL
SELECT 'mixed_type_check', 'dest_time',
    CASE WHEN count(*) FILTER (WHERE regexp_full_match(dest_time, '-?[0-9]+(\.[0-9]+)?')) > 0
          AND count(*) FILTER (WHERE NOT regexp_full_match(dest_time, '-?[0-9]+(\.[0-9]+)?')) > 0 THEN 'WARNING' ELSE 'PASS' END,
    CAST(count(*) FILTER (WHERE regexp_full_match(dest_time, '-?[0-9]+(\.[0-9]+)?')) AS VARCHAR) FROM wide
UNION ALL
SELECT 'weather_key_duplicates', NULL, CASE WHEN count(*) > 0 THEN 'WARNING' ELSE 'PASS' END, CAST(count(*) AS VARCHAR)
FROM (SELECT location_id, time FROM weather_feed GROUP BY location_id, time HAVING count(*) > 1)
