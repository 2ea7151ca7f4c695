SELECT location_id, time, CAST(strftime(time, '%Y%m%d') AS BIGINT) AS date,
    CAST(hour(time) * 100 + minute(time) AS BIGINT) AS time_hour_minute, temperature_2m, precipitation, rain, snowfall, weather_code, surface_pressure, cloud_cover, cloud_cover_low, wind_speed_10m, wind_speed_100m, wind_direction_10m, wind_direction_100m, wind_gusts_10m
FROM weather_hourly
