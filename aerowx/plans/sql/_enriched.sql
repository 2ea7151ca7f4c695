wide_joined AS (
    SELECT s.*, (s.crs_dep_time // 100) * 100 AS crs_dep_time_rounded,
        (s.crs_arr_time // 100) * 100 AS crs_arr_time_rounded,
        o.time AS origin_time,
        o.temperature_2m_c AS origin_temperature_2m_c,
        o.precipitation_mm AS origin_precipitation_mm,
        o.rain_mm AS origin_rain_mm,
        o.snowfall_cm AS origin_snowfall_cm,
        o.weather_code_wmo_code AS origin_weather_code_wmo_code,
        o.surface_pressure_hpa AS origin_surface_pressure_hpa,
        o.cloud_cover_percent AS origin_cloud_cover_percent,
        o.cloud_cover_low_percent AS origin_cloud_cover_low_percent,
        o.wind_speed_10m_kmh AS origin_wind_speed_10m_kmh,
        o.wind_speed_100m_kmh AS origin_wind_speed_100m_kmh,
        o.wind_direction_10m_deg AS origin_wind_direction_10m_deg,
        o.wind_direction_100m_deg AS origin_wind_direction_100m_deg,
        o.wind_gusts_10m_kmh AS origin_wind_gusts_10m_kmh,
        d.time AS dest_time,
        d.temperature_2m_c AS dest_temperature_2m_c,
        d.precipitation_mm AS dest_precipitation_mm,
        d.rain_mm AS dest_rain_mm,
        d.snowfall_cm AS dest_snowfall_cm,
        d.weather_code_wmo_code AS dest_weather_code_wmo_code,
        d.surface_pressure_hpa AS dest_surface_pressure_hpa,
        d.cloud_cover_percent AS dest_cloud_cover_percent,
        d.cloud_cover_low_percent AS dest_cloud_cover_low_percent,
        d.wind_speed_10m_kmh AS dest_wind_speed_10m_kmh,
        d.wind_speed_100m_kmh AS dest_wind_speed_100m_kmh,
        d.wind_direction_10m_deg AS dest_wind_direction_10m_deg,
        d.wind_direction_100m_deg AS dest_wind_direction_100m_deg,
        d.wind_gusts_10m_kmh AS dest_wind_gusts_10m_kmh
    FROM std_etl s
    LEFT JOIN weather_feed o ON o.date = s.fl_date AND o.location_id = s.origin_cities_encode
        AND o.time_hour_minute = (s.crs_dep_time // 100) * 100
    LEFT JOIN weather_feed d ON d.date = s.fl_date AND d.location_id = s.dest_cities_encode
        AND d.time_hour_minute = (s.crs_arr_time // 100) * 100
),
wide AS (
    SELECT *,
        dest_temperature_2m_c - origin_temperature_2m_c AS temp_2m_c_diff,
        dest_surface_pressure_hpa - origin_surface_pressure_hpa AS surface_pressure_hpa_diff,
        dest_wind_speed_10m_kmh - origin_wind_speed_10m_kmh AS wind_speed_10m_kmh_diff,
        dest_wind_speed_100m_kmh - origin_wind_speed_100m_kmh AS wind_speed_100m_kmh_diff,
        dest_cloud_cover_percent - dest_cloud_cover_low_percent AS dest_cloud_cover_diff
    FROM wide_joined
)
