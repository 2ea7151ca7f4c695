-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched
SELECT 'origin_time' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_time IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'dest_time' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_time IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'origin_temperature_2m_c' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_temperature_2m_c IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'origin_precipitation_mm' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_precipitation_mm IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'origin_rain_mm' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_rain_mm IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'origin_snowfall_cm' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_snowfall_cm IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'origin_weather_code_wmo_code' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_weather_code_wmo_code IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'origin_surface_pressure_hpa' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_surface_pressure_hpa IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'origin_cloud_cover_percent' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_cloud_cover_percent IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'origin_cloud_cover_low_percent' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_cloud_cover_low_percent IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'origin_wind_speed_10m_kmh' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_wind_speed_10m_kmh IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'origin_wind_speed_100m_kmh' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_wind_speed_100m_kmh IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'origin_wind_direction_10m_deg' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_wind_direction_10m_deg IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'origin_wind_direction_100m_deg' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_wind_direction_100m_deg IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'origin_wind_gusts_10m_kmh' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE origin_wind_gusts_10m_kmh IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'dest_temperature_2m_c' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_temperature_2m_c IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'dest_precipitation_mm' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_precipitation_mm IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'dest_rain_mm' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_rain_mm IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'dest_snowfall_cm' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_snowfall_cm IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'dest_weather_code_wmo_code' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_weather_code_wmo_code IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'dest_surface_pressure_hpa' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_surface_pressure_hpa IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'dest_cloud_cover_percent' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_cloud_cover_percent IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'dest_cloud_cover_low_percent' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_cloud_cover_low_percent IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'dest_wind_speed_10m_kmh' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_wind_speed_10m_kmh IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'dest_wind_speed_100m_kmh' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_wind_speed_100m_kmh IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'dest_wind_direction_10m_deg' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_wind_direction_10m_deg IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'dest_wind_direction_100m_deg' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_wind_direction_100m_deg IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
UNION ALL
SELECT 'dest_wind_gusts_10m_kmh' AS column, n AS null_count, CASE WHEN t > 0 THEN n * 100.0 / t END AS null_pct,
    CASE WHEN coalesce(n * 100.0 / nullif(t, 0), 0) <= 5 THEN 'PASS' ELSE 'WARNING' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE dest_wind_gusts_10m_kmh IS NULL) AS BIGINT) AS n, count(*) AS t FROM wide)
