feed_fields AS (
    SELECT string_split(line, ';') AS f FROM weather_feed_lines WHERE line_no > 1
),
feed_typed AS (
    SELECT CASE WHEN TRY_CAST(nullif(f[1], '') AS DOUBLE) = floor(TRY_CAST(nullif(f[1], '') AS DOUBLE)) THEN CAST(TRY_CAST(nullif(f[1], '') AS DOUBLE) AS BIGINT) END AS location_id,
        nullif(f[2], '') AS time,
        TRY_CAST(nullif(f[3], '') AS DOUBLE) AS temperature_2m_c,
        TRY_CAST(nullif(f[4], '') AS DOUBLE) AS precipitation_mm,
        TRY_CAST(nullif(f[5], '') AS DOUBLE) AS rain_mm,
        TRY_CAST(nullif(f[6], '') AS DOUBLE) AS snowfall_cm,
        CASE WHEN TRY_CAST(nullif(f[7], '') AS DOUBLE) = floor(TRY_CAST(nullif(f[7], '') AS DOUBLE)) THEN CAST(TRY_CAST(nullif(f[7], '') AS DOUBLE) AS BIGINT) END AS weather_code_wmo_code,
        TRY_CAST(nullif(f[8], '') AS DOUBLE) AS surface_pressure_hpa,
        CASE WHEN TRY_CAST(nullif(f[9], '') AS DOUBLE) = floor(TRY_CAST(nullif(f[9], '') AS DOUBLE)) THEN CAST(TRY_CAST(nullif(f[9], '') AS DOUBLE) AS BIGINT) END AS cloud_cover_percent,
        CASE WHEN TRY_CAST(nullif(f[10], '') AS DOUBLE) = floor(TRY_CAST(nullif(f[10], '') AS DOUBLE)) THEN CAST(TRY_CAST(nullif(f[10], '') AS DOUBLE) AS BIGINT) END AS cloud_cover_low_percent,
        TRY_CAST(nullif(f[11], '') AS DOUBLE) AS wind_speed_10m_kmh,
        TRY_CAST(nullif(f[12], '') AS DOUBLE) AS wind_speed_100m_kmh,
        CASE WHEN TRY_CAST(nullif(f[13], '') AS DOUBLE) = floor(TRY_CAST(nullif(f[13], '') AS DOUBLE)) THEN CAST(TRY_CAST(nullif(f[13], '') AS DOUBLE) AS BIGINT) END AS wind_direction_10m_deg,
        CASE WHEN TRY_CAST(nullif(f[14], '') AS DOUBLE) = floor(TRY_CAST(nullif(f[14], '') AS DOUBLE)) THEN CAST(TRY_CAST(nullif(f[14], '') AS DOUBLE) AS BIGINT) END AS wind_direction_100m_deg,
        TRY_CAST(nullif(f[15], '') AS DOUBLE) AS wind_gusts_10m_kmh
    FROM feed_fields WHERE len(f) <= 15
),
weather_feed AS (
    SELECT location_id, time,
        CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN CAST(substr(time, 1, 4) || substr(time, 6, 2) || substr(time, 9, 2) AS BIGINT) END AS date,
        CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN CAST(substr(time, 12, 2) || substr(time, 15, 2) AS BIGINT) END AS time_hour_minute,
        temperature_2m_c, precipitation_mm, rain_mm, snowfall_cm, weather_code_wmo_code, surface_pressure_hpa, cloud_cover_percent, cloud_cover_low_percent, wind_speed_10m_kmh, wind_speed_100m_kmh, wind_direction_10m_deg, wind_direction_100m_deg, wind_gusts_10m_kmh
    FROM feed_typed
)
