WITH hourly AS (
    SELECT location_id, date_trunc('hour', time) AS hour,
        avg(DISTINCT temperature_2m) FILTER (temperature_2m BETWEEN -35 AND 60) AS temperature_2m,
        avg(DISTINCT precipitation) FILTER (precipitation BETWEEN 0 AND 500) AS precipitation,
        avg(DISTINCT rain) AS rain,
        avg(DISTINCT snowfall) AS snowfall,
        min(weather_code) AS weather_code,
        avg(DISTINCT surface_pressure) FILTER (surface_pressure BETWEEN 800 AND 1050) AS surface_pressure,
        avg(DISTINCT cloud_cover) FILTER (cloud_cover BETWEEN 0 AND 100) AS cloud_cover,
        avg(DISTINCT cloud_cover_low) AS cloud_cover_low,
        avg(DISTINCT wind_speed_10m) FILTER (wind_speed_10m BETWEEN 0 AND 200) AS wind_speed_10m,
        avg(DISTINCT wind_speed_100m) AS wind_speed_100m,
        min(wind_direction_10m) AS wind_direction_10m,
        min(wind_direction_100m) AS wind_direction_100m,
        avg(DISTINCT wind_gusts_10m) AS wind_gusts_10m
    FROM weather_hourly GROUP BY ALL
),
hours AS (
    SELECT location_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM hourly GROUP BY location_id
),
series AS (
    SELECT h.location_id, h.hour, epoch(h.hour) AS moment,
        v.temperature_2m, last_value(CASE WHEN v.temperature_2m IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.temperature_2m} END IGNORE NULLS) OVER before AS temperature_2m_before,
        first_value(CASE WHEN v.temperature_2m IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.temperature_2m} END IGNORE NULLS) OVER after AS temperature_2m_after,
        v.precipitation, last_value(CASE WHEN v.precipitation IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.precipitation} END IGNORE NULLS) OVER before AS precipitation_before,
        first_value(CASE WHEN v.precipitation IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.precipitation} END IGNORE NULLS) OVER after AS precipitation_after,
        v.rain, last_value(CASE WHEN v.rain IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.rain} END IGNORE NULLS) OVER before AS rain_before,
        first_value(CASE WHEN v.rain IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.rain} END IGNORE NULLS) OVER after AS rain_after,
        v.snowfall, last_value(CASE WHEN v.snowfall IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.snowfall} END IGNORE NULLS) OVER before AS snowfall_before,
        first_value(CASE WHEN v.snowfall IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.snowfall} END IGNORE NULLS) OVER after AS snowfall_after,
        v.weather_code, last_value(CASE WHEN v.weather_code IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.weather_code} END IGNORE NULLS) OVER before AS weather_code_before,
        first_value(CASE WHEN v.weather_code IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.weather_code} END IGNORE NULLS) OVER after AS weather_code_after,
        v.surface_pressure, last_value(CASE WHEN v.surface_pressure IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.surface_pressure} END IGNORE NULLS) OVER before AS surface_pressure_before,
        first_value(CASE WHEN v.surface_pressure IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.surface_pressure} END IGNORE NULLS) OVER after AS surface_pressure_after,
        v.cloud_cover, last_value(CASE WHEN v.cloud_cover IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.cloud_cover} END IGNORE NULLS) OVER before AS cloud_cover_before,
        first_value(CASE WHEN v.cloud_cover IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.cloud_cover} END IGNORE NULLS) OVER after AS cloud_cover_after,
        v.cloud_cover_low, last_value(CASE WHEN v.cloud_cover_low IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.cloud_cover_low} END IGNORE NULLS) OVER before AS cloud_cover_low_before,
        first_value(CASE WHEN v.cloud_cover_low IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.cloud_cover_low} END IGNORE NULLS) OVER after AS cloud_cover_low_after,
        v.wind_speed_10m, last_value(CASE WHEN v.wind_speed_10m IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.wind_speed_10m} END IGNORE NULLS) OVER before AS wind_speed_10m_before,
        first_value(CASE WHEN v.wind_speed_10m IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.wind_speed_10m} END IGNORE NULLS) OVER after AS wind_speed_10m_after,
        v.wind_speed_100m, last_value(CASE WHEN v.wind_speed_100m IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.wind_speed_100m} END IGNORE NULLS) OVER before AS wind_speed_100m_before,
        first_value(CASE WHEN v.wind_speed_100m IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.wind_speed_100m} END IGNORE NULLS) OVER after AS wind_speed_100m_after,
        v.wind_direction_10m, last_value(CASE WHEN v.wind_direction_10m IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.wind_direction_10m} END IGNORE NULLS) OVER before AS wind_direction_10m_before,
        first_value(CASE WHEN v.wind_direction_10m IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.wind_direction_10m} END IGNORE NULLS) OVER after AS wind_direction_10m_after,
        v.wind_direction_100m, last_value(CASE WHEN v.wind_direction_100m IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.wind_direction_100m} END IGNORE NULLS) OVER before AS wind_direction_100m_before,
        first_value(CASE WHEN v.wind_direction_100m IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.wind_direction_100m} END IGNORE NULLS) OVER after AS wind_direction_100m_after,
        v.wind_gusts_10m, last_value(CASE WHEN v.wind_gusts_10m IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.wind_gusts_10m} END IGNORE NULLS) OVER before AS wind_gusts_10m_before,
        first_value(CASE WHEN v.wind_gusts_10m IS NOT NULL THEN {'moment': epoch(h.hour), 'value': v.wind_gusts_10m} END IGNORE NULLS) OVER after AS wind_gusts_10m_after
    FROM hours h LEFT JOIN hourly v ON v.location_id = h.location_id AND v.hour = h.hour
    WINDOW before AS (PARTITION BY h.location_id ORDER BY h.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        after AS (PARTITION BY h.location_id ORDER BY h.hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT location_id, CAST(hour AS TIMESTAMP) AS time,
    round(CASE WHEN temperature_2m_before.moment < temperature_2m_after.moment THEN temperature_2m_before.value + (temperature_2m_after.value - temperature_2m_before.value) * (moment - temperature_2m_before.moment) / (temperature_2m_after.moment - temperature_2m_before.moment)
        ELSE coalesce(temperature_2m_before.value, temperature_2m_after.value) END, 6) AS temperature_2m,
    round(CASE WHEN precipitation_before.moment < precipitation_after.moment THEN precipitation_before.value + (precipitation_after.value - precipitation_before.value) * (moment - precipitation_before.moment) / (precipitation_after.moment - precipitation_before.moment)
        ELSE coalesce(precipitation_before.value, precipitation_after.value) END, 6) AS precipitation,
    round(CASE WHEN rain_before.moment < rain_after.moment THEN rain_before.value + (rain_after.value - rain_before.value) * (moment - rain_before.moment) / (rain_after.moment - rain_before.moment)
        ELSE coalesce(rain_before.value, rain_after.value) END, 6) AS rain,
    round(CASE WHEN snowfall_before.moment < snowfall_after.moment THEN snowfall_before.value + (snowfall_after.value - snowfall_before.value) * (moment - snowfall_before.moment) / (snowfall_after.moment - snowfall_before.moment)
        ELSE coalesce(snowfall_before.value, snowfall_after.value) END, 6) AS snowfall,
    coalesce(weather_code_before.value, weather_code_after.value) AS weather_code,
    round(CASE WHEN surface_pressure_before.moment < surface_pressure_after.moment THEN surface_pressure_before.value + (surface_pressure_after.value - surface_pressure_before.value) * (moment - surface_pressure_before.moment) / (surface_pressure_after.moment - surface_pressure_before.moment)
        ELSE coalesce(surface_pressure_before.value, surface_pressure_after.value) END, 6) AS surface_pressure,
    round(CASE WHEN cloud_cover_before.moment < cloud_cover_after.moment THEN cloud_cover_before.value + (cloud_cover_after.value - cloud_cover_before.value) * (moment - cloud_cover_before.moment) / (cloud_cover_after.moment - cloud_cover_before.moment)
        ELSE coalesce(cloud_cover_before.value, cloud_cover_after.value) END, 6) AS cloud_cover,
    round(CASE WHEN cloud_cover_low_before.moment < cloud_cover_low_after.moment THEN cloud_cover_low_before.value + (cloud_cover_low_after.value - cloud_cover_low_before.value) * (moment - cloud_cover_low_before.moment) / (cloud_cover_low_after.moment - cloud_cover_low_before.moment)
        ELSE coalesce(cloud_cover_low_before.value, cloud_cover_low_after.value) END, 6) AS cloud_cover_low,
    round(CASE WHEN wind_speed_10m_before.moment < wind_speed_10m_after.moment THEN wind_speed_10m_before.value + (wind_speed_10m_after.value - wind_speed_10m_before.value) * (moment - wind_speed_10m_before.moment) / (wind_speed_10m_after.moment - wind_speed_10m_before.moment)
        ELSE coalesce(wind_speed_10m_before.value, wind_speed_10m_after.value) END, 6) AS wind_speed_10m,
    round(CASE WHEN wind_speed_100m_before.moment < wind_speed_100m_after.moment THEN wind_speed_100m_before.value + (wind_speed_100m_after.value - wind_speed_100m_before.value) * (moment - wind_speed_100m_before.moment) / (wind_speed_100m_after.moment - wind_speed_100m_before.moment)
        ELSE coalesce(wind_speed_100m_before.value, wind_speed_100m_after.value) END, 6) AS wind_speed_100m,
    coalesce(wind_direction_10m_before.value, wind_direction_10m_after.value) AS wind_direction_10m,
    coalesce(wind_direction_100m_before.value, wind_direction_100m_after.value) AS wind_direction_100m,
    round(CASE WHEN wind_gusts_10m_before.moment < wind_gusts_10m_after.moment THEN wind_gusts_10m_before.value + (wind_gusts_10m_after.value - wind_gusts_10m_before.value) * (moment - wind_gusts_10m_before.moment) / (wind_gusts_10m_after.moment - wind_gusts_10m_before.moment)
        ELSE coalesce(wind_gusts_10m_before.value, wind_gusts_10m_after.value) END, 6) AS wind_gusts_10m,
    CAST((temperature_2m IS NULL)::INT + (precipitation IS NULL)::INT + (rain IS NULL)::INT + (snowfall IS NULL)::INT + (weather_code IS NULL)::INT + (surface_pressure IS NULL)::INT + (cloud_cover IS NULL)::INT + (cloud_cover_low IS NULL)::INT + (wind_speed_10m IS NULL)::INT + (wind_speed_100m IS NULL)::INT + (wind_direction_10m IS NULL)::INT + (wind_direction_100m IS NULL)::INT + (wind_gusts_10m IS NULL)::INT AS INT) AS filled
FROM series
