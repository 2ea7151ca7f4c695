-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched
origin_joined AS (
    SELECT count(*) AS n FROM std_etl s LEFT JOIN weather_feed w
        ON w.date = s.fl_date AND w.location_id = s.origin_cities_encode AND w.time_hour_minute = s.crs_dep_time // 100 * 100
),
passed AS (
    SELECT (SELECT count(*) FROM weather_feed_lines WHERE line_no > 1) AS lines, (SELECT count(*) FROM weather_feed) AS feed,
        (SELECT count(*) FROM flights_raw) AS flights, (SELECT count(*) FROM top_flights) AS top,
        (SELECT count(*) FROM clean_flights) AS cleaned, (SELECT count(*) FROM std_etl) AS standard,
        (SELECT n FROM origin_joined) AS origin, (SELECT count(*) FROM wide) AS dest
)
SELECT unnest(['weather_feed', 'top_city_filter', 'clean', 'standardize', 'origin_weather', 'dest_weather', 'fact']) AS step, 'rows_in' AS measure,
    CAST(NULL AS VARCHAR) AS column_name, unnest([lines, flights, top, cleaned, standard, origin, dest]) AS value FROM passed
UNION ALL
SELECT unnest(['weather_feed', 'top_city_filter', 'clean', 'standardize', 'origin_weather', 'dest_weather', 'fact']), 'rows_out', NULL,
    unnest([feed, top, cleaned, standard, origin, dest, dest]) FROM passed
UNION ALL
SELECT 'dest_weather', 'null_cells', unnest(['origin_time', 'dest_time', 'origin_temperature_2m_c', 'origin_precipitation_mm', 'origin_rain_mm', 'origin_snowfall_cm', 'origin_weather_code_wmo_code', 'origin_surface_pressure_hpa', 'origin_cloud_cover_percent', 'origin_cloud_cover_low_percent', 'origin_wind_speed_10m_kmh', 'origin_wind_speed_100m_kmh', 'origin_wind_direction_10m_deg', 'origin_wind_direction_100m_deg', 'origin_wind_gusts_10m_kmh', 'dest_temperature_2m_c', 'dest_precipitation_mm', 'dest_rain_mm', 'dest_snowfall_cm', 'dest_weather_code_wmo_code', 'dest_surface_pressure_hpa', 'dest_cloud_cover_percent', 'dest_cloud_cover_low_percent', 'dest_wind_speed_10m_kmh', 'dest_wind_speed_100m_kmh', 'dest_wind_direction_10m_deg', 'dest_wind_direction_100m_deg', 'dest_wind_gusts_10m_kmh']),
    unnest([count(*) - count(origin_time), count(*) - count(dest_time), count(*) - count(origin_temperature_2m_c), count(*) - count(origin_precipitation_mm), count(*) - count(origin_rain_mm), count(*) - count(origin_snowfall_cm), count(*) - count(origin_weather_code_wmo_code), count(*) - count(origin_surface_pressure_hpa), count(*) - count(origin_cloud_cover_percent), count(*) - count(origin_cloud_cover_low_percent), count(*) - count(origin_wind_speed_10m_kmh), count(*) - count(origin_wind_speed_100m_kmh), count(*) - count(origin_wind_direction_10m_deg), count(*) - count(origin_wind_direction_100m_deg), count(*) - count(origin_wind_gusts_10m_kmh), count(*) - count(dest_temperature_2m_c), count(*) - count(dest_precipitation_mm), count(*) - count(dest_rain_mm), count(*) - count(dest_snowfall_cm), count(*) - count(dest_weather_code_wmo_code), count(*) - count(dest_surface_pressure_hpa), count(*) - count(dest_cloud_cover_percent), count(*) - count(dest_cloud_cover_low_percent), count(*) - count(dest_wind_speed_10m_kmh), count(*) - count(dest_wind_speed_100m_kmh), count(*) - count(dest_wind_direction_10m_deg), count(*) - count(dest_wind_direction_100m_deg), count(*) - count(dest_wind_gusts_10m_kmh)]) FROM wide
UNION ALL
SELECT 'dest_weather', 'out_of_range', unnest(['origin_temperature_2m_c', 'dest_temperature_2m_c', 'origin_precipitation_mm', 'dest_precipitation_mm', 'origin_wind_speed_10m_kmh', 'dest_wind_speed_10m_kmh', 'origin_cloud_cover_percent', 'dest_cloud_cover_percent', 'origin_surface_pressure_hpa', 'dest_surface_pressure_hpa']),
    unnest([count(*) FILTER (origin_temperature_2m_c NOT BETWEEN -50 AND 60),
        count(*) FILTER (dest_temperature_2m_c NOT BETWEEN -50 AND 60),
        count(*) FILTER (origin_precipitation_mm NOT BETWEEN 0 AND 2000),
        count(*) FILTER (dest_precipitation_mm NOT BETWEEN 0 AND 2000),
        count(*) FILTER (origin_wind_speed_10m_kmh NOT BETWEEN 0 AND 300),
        count(*) FILTER (dest_wind_speed_10m_kmh NOT BETWEEN 0 AND 300),
        count(*) FILTER (origin_cloud_cover_percent NOT BETWEEN 0 AND 100),
        count(*) FILTER (dest_cloud_cover_percent NOT BETWEEN 0 AND 100),
        count(*) FILTER (origin_surface_pressure_hpa NOT BETWEEN 800 AND 1100),
        count(*) FILTER (dest_surface_pressure_hpa NOT BETWEEN 800 AND 1100)]) FROM wide
