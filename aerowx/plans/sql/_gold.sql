weather_std AS (
    SELECT location_id, time, CAST(strftime(time, '%Y%m%d') AS BIGINT) AS date,
        CAST(hour(time) * 100 + minute(time) AS BIGINT) AS time_hour_minute, temperature_2m, precipitation, rain, snowfall, weather_code, surface_pressure, cloud_cover, cloud_cover_low, wind_speed_10m, wind_speed_100m, wind_direction_10m, wind_direction_100m, wind_gusts_10m
    FROM weather_hourly
),
gold_joined AS (
    SELECT s.*, (s.crs_dep_time // 100) * 100 AS crs_dep_time_rounded,
        (s.crs_arr_time // 100) * 100 AS crs_arr_time_rounded,
        o.time AS origin_time,
        o.temperature_2m AS origin_temperature_2m,
        o.precipitation AS origin_precipitation,
        o.rain AS origin_rain,
        o.snowfall AS origin_snowfall,
        o.weather_code AS origin_weather_code,
        o.surface_pressure AS origin_surface_pressure,
        o.cloud_cover AS origin_cloud_cover,
        o.cloud_cover_low AS origin_cloud_cover_low,
        o.wind_speed_10m AS origin_wind_speed_10m,
        o.wind_speed_100m AS origin_wind_speed_100m,
        o.wind_direction_10m AS origin_wind_direction_10m,
        o.wind_direction_100m AS origin_wind_direction_100m,
        o.wind_gusts_10m AS origin_wind_gusts_10m,
        d.time AS dest_time,
        d.temperature_2m AS dest_temperature_2m,
        d.precipitation AS dest_precipitation,
        d.rain AS dest_rain,
        d.snowfall AS dest_snowfall,
        d.weather_code AS dest_weather_code,
        d.surface_pressure AS dest_surface_pressure,
        d.cloud_cover AS dest_cloud_cover,
        d.cloud_cover_low AS dest_cloud_cover_low,
        d.wind_speed_10m AS dest_wind_speed_10m,
        d.wind_speed_100m AS dest_wind_speed_100m,
        d.wind_direction_10m AS dest_wind_direction_10m,
        d.wind_direction_100m AS dest_wind_direction_100m,
        d.wind_gusts_10m AS dest_wind_gusts_10m
    FROM std_elt s
    LEFT JOIN weather_std o ON o.date = s.fl_date AND o.location_id = s.origin_cities_encode
        AND o.time_hour_minute = (s.crs_dep_time // 100) * 100
    LEFT JOIN weather_std d ON d.date = s.fl_date AND d.location_id = s.dest_cities_encode
        AND d.time_hour_minute = (s.crs_arr_time // 100) * 100
),
gold AS (
    SELECT *,
        dest_temperature_2m - origin_temperature_2m AS temp_2m_diff,
        dest_surface_pressure - origin_surface_pressure AS surface_pressure_diff,
        dest_wind_speed_10m - origin_wind_speed_10m AS wind_speed_10m_diff,
        dest_wind_speed_100m - origin_wind_speed_100m AS wind_speed_100m_diff,
        CAST(dest_cloud_cover - dest_cloud_cover_low AS DOUBLE) AS dest_cloud_cover_diff
    FROM gold_joined
)
