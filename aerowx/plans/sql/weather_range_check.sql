-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched
SELECT 'origin_temperature_2m_c' AS column, -35.0 AS lower, 60.0 AS upper, o AS out_of_range, mn AS min_offender, mx AS max_offender,
    CASE WHEN o = 0 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_temperature_2m_c < -35 OR origin_temperature_2m_c > 60) AS BIGINT) AS o,
             CAST(min(origin_temperature_2m_c) FILTER (WHERE origin_temperature_2m_c < -35 OR origin_temperature_2m_c > 60) AS DOUBLE) AS mn,
             CAST(max(origin_temperature_2m_c) FILTER (WHERE origin_temperature_2m_c < -35 OR origin_temperature_2m_c > 60) AS DOUBLE) AS mx FROM wide)
UNION ALL
SELECT 'dest_temperature_2m_c' AS column, -35.0 AS lower, 60.0 AS upper, o AS out_of_range, mn AS min_offender, mx AS max_offender,
    CASE WHEN o = 0 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_temperature_2m_c < -35 OR dest_temperature_2m_c > 60) AS BIGINT) AS o,
             CAST(min(dest_temperature_2m_c) FILTER (WHERE dest_temperature_2m_c < -35 OR dest_temperature_2m_c > 60) AS DOUBLE) AS mn,
             CAST(max(dest_temperature_2m_c) FILTER (WHERE dest_temperature_2m_c < -35 OR dest_temperature_2m_c > 60) AS DOUBLE) AS mx FROM wide)
UNION ALL
SELECT 'origin_precipitation_mm' AS column, 0.0 AS lower, 500.0 AS upper, o AS out_of_range, mn AS min_offender, mx AS max_offender,
    CASE WHEN o = 0 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_precipitation_mm < 0 OR origin_precipitation_mm > 500) AS BIGINT) AS o,
             CAST(min(origin_precipitation_mm) FILTER (WHERE origin_precipitation_mm < 0 OR origin_precipitation_mm > 500) AS DOUBLE) AS mn,
             CAST(max(origin_precipitation_mm) FILTER (WHERE origin_precipitation_mm < 0 OR origin_precipitation_mm > 500) AS DOUBLE) AS mx FROM wide)
UNION ALL
SELECT 'dest_precipitation_mm' AS column, 0.0 AS lower, 500.0 AS upper, o AS out_of_range, mn AS min_offender, mx AS max_offender,
    CASE WHEN o = 0 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_precipitation_mm < 0 OR dest_precipitation_mm > 500) AS BIGINT) AS o,
             CAST(min(dest_precipitation_mm) FILTER (WHERE dest_precipitation_mm < 0 OR dest_precipitation_mm > 500) AS DOUBLE) AS mn,
             CAST(max(dest_precipitation_mm) FILTER (WHERE dest_precipitation_mm < 0 OR dest_precipitation_mm > 500) AS DOUBLE) AS mx FROM wide)
UNION ALL
SELECT 'origin_wind_speed_10m_kmh' AS column, 0.0 AS lower, 200.0 AS upper, o AS out_of_range, mn AS min_offender, mx AS max_offender,
    CASE WHEN o = 0 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_wind_speed_10m_kmh < 0 OR origin_wind_speed_10m_kmh > 200) AS BIGINT) AS o,
             CAST(min(origin_wind_speed_10m_kmh) FILTER (WHERE origin_wind_speed_10m_kmh < 0 OR origin_wind_speed_10m_kmh > 200) AS DOUBLE) AS mn,
             CAST(max(origin_wind_speed_10m_kmh) FILTER (WHERE origin_wind_speed_10m_kmh < 0 OR origin_wind_speed_10m_kmh > 200) AS DOUBLE) AS mx FROM wide)
UNION ALL
SELECT 'dest_wind_speed_10m_kmh' AS column, 0.0 AS lower, 200.0 AS upper, o AS out_of_range, mn AS min_offender, mx AS max_offender,
    CASE WHEN o = 0 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_wind_speed_10m_kmh < 0 OR dest_wind_speed_10m_kmh > 200) AS BIGINT) AS o,
             CAST(min(dest_wind_speed_10m_kmh) FILTER (WHERE dest_wind_speed_10m_kmh < 0 OR dest_wind_speed_10m_kmh > 200) AS DOUBLE) AS mn,
             CAST(max(dest_wind_speed_10m_kmh) FILTER (WHERE dest_wind_speed_10m_kmh < 0 OR dest_wind_speed_10m_kmh > 200) AS DOUBLE) AS mx FROM wide)
UNION ALL
SELECT 'origin_cloud_cover_percent' AS column, 0.0 AS lower, 100.0 AS upper, o AS out_of_range, mn AS min_offender, mx AS max_offender,
    CASE WHEN o = 0 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_cloud_cover_percent < 0 OR origin_cloud_cover_percent > 100) AS BIGINT) AS o,
             CAST(min(origin_cloud_cover_percent) FILTER (WHERE origin_cloud_cover_percent < 0 OR origin_cloud_cover_percent > 100) AS DOUBLE) AS mn,
             CAST(max(origin_cloud_cover_percent) FILTER (WHERE origin_cloud_cover_percent < 0 OR origin_cloud_cover_percent > 100) AS DOUBLE) AS mx FROM wide)
UNION ALL
SELECT 'dest_cloud_cover_percent' AS column, 0.0 AS lower, 100.0 AS upper, o AS out_of_range, mn AS min_offender, mx AS max_offender,
    CASE WHEN o = 0 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_cloud_cover_percent < 0 OR dest_cloud_cover_percent > 100) AS BIGINT) AS o,
             CAST(min(dest_cloud_cover_percent) FILTER (WHERE dest_cloud_cover_percent < 0 OR dest_cloud_cover_percent > 100) AS DOUBLE) AS mn,
             CAST(max(dest_cloud_cover_percent) FILTER (WHERE dest_cloud_cover_percent < 0 OR dest_cloud_cover_percent > 100) AS DOUBLE) AS mx FROM wide)
UNION ALL
SELECT 'origin_surface_pressure_hpa' AS column, 800.0 AS lower, 1050.0 AS upper, o AS out_of_range, mn AS min_offender, mx AS max_offender,
    CASE WHEN o = 0 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_surface_pressure_hpa < 800 OR origin_surface_pressure_hpa > 1050) AS BIGINT) AS o,
             CAST(min(origin_surface_pressure_hpa) FILTER (WHERE origin_surface_pressure_hpa < 800 OR origin_surface_pressure_hpa > 1050) AS DOUBLE) AS mn,
             CAST(max(origin_surface_pressure_hpa) FILTER (WHERE origin_surface_pressure_hpa < 800 OR origin_surface_pressure_hpa > 1050) AS DOUBLE) AS mx FROM wide)
UNION ALL
SELECT 'dest_surface_pressure_hpa' AS column, 800.0 AS lower, 1050.0 AS upper, o AS out_of_range, mn AS min_offender, mx AS max_offender,
    CASE WHEN o = 0 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_surface_pressure_hpa < 800 OR dest_surface_pressure_hpa > 1050) AS BIGINT) AS o,
             CAST(min(dest_surface_pressure_hpa) FILTER (WHERE dest_surface_pressure_hpa < 800 OR dest_surface_pressure_hpa > 1050) AS DOUBLE) AS mn,
             CAST(max(dest_surface_pressure_hpa) FILTER (WHERE dest_surface_pressure_hpa < 800 OR dest_surface_pressure_hpa > 1050) AS DOUBLE) AS mx FROM wide)
