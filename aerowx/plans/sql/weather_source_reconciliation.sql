-- include: _weather_feed
feed_single AS (
    SELECT location_id, time AS tkey, true AS fp, CAST(min(temperature_2m_c) AS DOUBLE) AS f0, CAST(min(precipitation_mm) AS DOUBLE) AS f1, CAST(min(rain_mm) AS DOUBLE) AS f2, CAST(min(snowfall_cm) AS DOUBLE) AS f3, CAST(min(weather_code_wmo_code) AS DOUBLE) AS f4, CAST(min(surface_pressure_hpa) AS DOUBLE) AS f5, CAST(min(cloud_cover_percent) AS DOUBLE) AS f6, CAST(min(cloud_cover_low_percent) AS DOUBLE) AS f7, CAST(min(wind_speed_10m_kmh) AS DOUBLE) AS f8, CAST(min(wind_speed_100m_kmh) AS DOUBLE) AS f9, CAST(min(wind_direction_10m_deg) AS DOUBLE) AS f10, CAST(min(wind_direction_100m_deg) AS DOUBLE) AS f11, CAST(min(wind_gusts_10m_kmh) AS DOUBLE) AS f12
    FROM weather_feed GROUP BY location_id, time HAVING count(*) = 1
),
hourly_single AS (
    SELECT location_id, strftime(time, '%Y-%m-%dT%H:%M') AS tkey, true AS hp, CAST(min(temperature_2m) AS DOUBLE) AS h0, CAST(min(precipitation) AS DOUBLE) AS h1, CAST(min(rain) AS DOUBLE) AS h2, CAST(min(snowfall) AS DOUBLE) AS h3, CAST(min(weather_code) AS DOUBLE) AS h4, CAST(min(surface_pressure) AS DOUBLE) AS h5, CAST(min(cloud_cover) AS DOUBLE) AS h6, CAST(min(cloud_cover_low) AS DOUBLE) AS h7, CAST(min(wind_speed_10m) AS DOUBLE) AS h8, CAST(min(wind_speed_100m) AS DOUBLE) AS h9, CAST(min(wind_direction_10m) AS DOUBLE) AS h10, CAST(min(wind_direction_100m) AS DOUBLE) AS h11, CAST(min(wind_gusts_10m) AS DOUBLE) AS h12
    FROM weather_hourly GROUP BY location_id, time HAVING count(*) = 1
),
both_sources AS (
    SELECT * FROM feed_single f FULL OUTER JOIN hourly_single h USING (location_id, tkey)
)
SELECT 'temperature_2m' AS column_name, CAST(count(*) FILTER (WHERE fp AND hp) AS BIGINT) AS matched_keys,
    CAST(count(*) FILTER (WHERE fp AND hp IS NULL) AS BIGINT) AS only_feed,
    CAST(count(*) FILTER (WHERE hp AND fp IS NULL) AS BIGINT) AS only_hourly,
    CAST(count(*) FILTER (WHERE fp AND hp AND (abs(f0 - h0) > 0.005 OR ((f0 IS NULL) <> (h0 IS NULL)))) AS BIGINT) AS differing
FROM both_sources
UNION ALL
SELECT 'precipitation' AS column_name, CAST(count(*) FILTER (WHERE fp AND hp) AS BIGINT) AS matched_keys,
    CAST(count(*) FILTER (WHERE fp AND hp IS NULL) AS BIGINT) AS only_feed,
    CAST(count(*) FILTER (WHERE hp AND fp IS NULL) AS BIGINT) AS only_hourly,
    CAST(count(*) FILTER (WHERE fp AND hp AND (abs(f1 - h1) > 0.005 OR ((f1 IS NULL) <> (h1 IS NULL)))) AS BIGINT) AS differing
FROM both_sources
UNION ALL
SELECT 'rain' AS column_name, CAST(count(*) FILTER (WHERE fp AND hp) AS BIGINT) AS matched_keys,
    CAST(count(*) FILTER (WHERE fp AND hp IS NULL) AS BIGINT) AS only_feed,
    CAST(count(*) FILTER (WHERE hp AND fp IS NULL) AS BIGINT) AS only_hourly,
    CAST(count(*) FILTER (WHERE fp AND hp AND (abs(f2 - h2) > 0.005 OR ((f2 IS NULL) <> (h2 IS NULL)))) AS BIGINT) AS differing
FROM both_sources
UNION ALL
SELECT 'snowfall' AS column_name, CAST(count(*) FILTER (WHERE fp AND hp) AS BIGINT) AS matched_keys,
    CAST(count(*) FILTER (WHERE fp AND hp IS NULL) AS BIGINT) AS only_feed,
    CAST(count(*) FILTER (WHERE hp AND fp IS NULL) AS BIGINT) AS only_hourly,
    CAST(count(*) FILTER (WHERE fp AND hp AND (abs(f3 - h3) > 0.005 OR ((f3 IS NULL) <> (h3 IS NULL)))) AS BIGINT) AS differing
FROM both_sources
UNION ALL
SELECT 'weather_code' AS column_name, CAST(count(*) FILTER (WHERE fp AND hp) AS BIGINT) AS matched_keys,
    CAST(count(*) FILTER (WHERE fp AND hp IS NULL) AS BIGINT) AS only_feed,
    CAST(count(*) FILTER (WHERE hp AND fp IS NULL) AS BIGINT) AS only_hourly,
    CAST(count(*) FILTER (WHERE fp AND hp AND (abs(f4 - h4) > 0.005 OR ((f4 IS NULL) <> (h4 IS NULL)))) AS BIGINT) AS differing
FROM both_sources
UNION ALL
SELECT 'surface_pressure' AS column_name, CAST(count(*) FILTER (WHERE fp AND hp) AS BIGINT) AS matched_keys,
    CAST(count(*) FILTER (WHERE fp AND hp IS NULL) AS BIGINT) AS only_feed,
    CAST(count(*) FILTER (WHERE hp AND fp IS NULL) AS BIGINT) AS only_hourly,
    CAST(count(*) FILTER (WHERE fp AND hp AND (abs(f5 - h5) > 0.005 OR ((f5 IS NULL) <> (h5 IS NULL)))) AS BIGINT) AS differing
FROM both_sources
UNION ALL
SELECT 'cloud_cover' AS column_name, CAST(count(*) FILTER (WHERE fp AND hp) AS BIGINT) AS matched_keys,
    CAST(count(*) FILTER (WHERE fp AND hp IS NULL) AS BIGINT) AS only_feed,
    CAST(count(*) FILTER (WHERE hp AND fp IS NULL) AS BIGINT) AS only_hourly,
    CAST(count(*) FILTER (WHERE fp AND hp AND (abs(f6 - h6) > 0.005 OR ((f6 IS NULL) <> (h6 IS NULL)))) AS BIGINT) AS differing
FROM both_sources
UNION ALL
SELECT 'cloud_cover_low' AS column_name, CAST(count(*) FILTER (WHERE fp AND hp) AS BIGINT) AS matched_keys,
    CAST(count(*) FILTER (WHERE fp AND hp IS NULL) AS BIGINT) AS only_feed,
    CAST(count(*) FILTER (WHERE hp AND fp IS NULL) AS BIGINT) AS only_hourly,
    CAST(count(*) FILTER (WHERE fp AND hp AND (abs(f7 - h7) > 0.005 OR ((f7 IS NULL) <> (h7 IS NULL)))) AS BIGINT) AS differing
FROM both_sources
UNION ALL
SELECT 'wind_speed_10m' AS column_name, CAST(count(*) FILTER (WHERE fp AND hp) AS BIGINT) AS matched_keys,
    CAST(count(*) FILTER (WHERE fp AND hp IS NULL) AS BIGINT) AS only_feed,
    CAST(count(*) FILTER (WHERE hp AND fp IS NULL) AS BIGINT) AS only_hourly,
    CAST(count(*) FILTER (WHERE fp AND hp AND (abs(f8 - h8) > 0.005 OR ((f8 IS NULL) <> (h8 IS NULL)))) AS BIGINT) AS differing
FROM both_sources
UNION ALL
SELECT 'wind_speed_100m' AS column_name, CAST(count(*) FILTER (WHERE fp AND hp) AS BIGINT) AS matched_keys,
    CAST(count(*) FILTER (WHERE fp AND hp IS NULL) AS BIGINT) AS only_feed,
    CAST(count(*) FILTER (WHERE hp AND fp IS NULL) AS BIGINT) AS only_hourly,
    CAST(count(*) FILTER (WHERE fp AND hp AND (abs(f9 - h9) > 0.005 OR ((f9 IS NULL) <> (h9 IS NULL)))) AS BIGINT) AS differing
FROM both_sources
UNION ALL
SELECT 'wind_direction_10m' AS column_name, CAST(count(*) FILTER (WHERE fp AND hp) AS BIGINT) AS matched_keys,
    CAST(count(*) FILTER (WHERE fp AND hp IS NULL) AS BIGINT) AS only_feed,
    CAST(count(*) FILTER (WHERE hp AND fp IS NULL) AS BIGINT) AS only_hourly,
    CAST(count(*) FILTER (WHERE fp AND hp AND (abs(f10 - h10) > 0.005 OR ((f10 IS NULL) <> (h10 IS NULL)))) AS BIGINT) AS differing
FROM both_sources
UNION ALL
SELECT 'wind_direction_100m' AS column_name, CAST(count(*) FILTER (WHERE fp AND hp) AS BIGINT) AS matched_keys,
    CAST(count(*) FILTER (WHERE fp AND hp IS NULL) AS BIGINT) AS only_feed,
    CAST(count(*) FILTER (WHERE hp AND fp IS NULL) AS BIGINT) AS only_hourly,
    CAST(count(*) FILTER (WHERE fp AND hp AND (abs(f11 - h11) > 0.005 OR ((f11 IS NULL) <> (h11 IS NULL)))) AS BIGINT) AS differing
FROM both_sources
UNION ALL
SELECT 'wind_gusts_10m' AS column_name, CAST(count(*) FILTER (WHERE fp AND hp) AS BIGINT) AS matched_keys,
    CAST(count(*) FILTER (WHERE fp AND hp IS NULL) AS BIGINT) AS only_feed,
    CAST(count(*) FILTER (WHERE hp AND fp IS NULL) AS BIGINT) AS only_hourly,
    CAST(count(*) FILTER (WHERE fp AND hp AND (abs(f12 - h12) > 0.005 OR ((f12 IS NULL) <> (h12 IS NULL)))) AS BIGINT) AS differing
FROM both_sources
