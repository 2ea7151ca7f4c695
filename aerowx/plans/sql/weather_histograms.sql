SELECT 'temperature_2m' AS column_name, CAST(b.bin AS INTEGER) AS bin,
    CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 30) END AS lower,
    CASE WHEN s.lo = s.hi THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30) END AS upper,
    CAST((SELECT count(*) FROM weather_hourly w WHERE w.temperature_2m IS NOT NULL AND (
        (s.lo = s.hi) OR
        (w.temperature_2m >= s.lo + b.bin * ((s.hi - s.lo) / 30) AND w.temperature_2m < s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30)) OR
        (b.bin = 29 AND w.temperature_2m = s.hi))) AS BIGINT) AS n
FROM (SELECT CAST(min(temperature_2m) AS DOUBLE) AS lo, CAST(max(temperature_2m) AS DOUBLE) AS hi FROM weather_hourly) s,
     (SELECT range AS bin FROM range(30)) b
WHERE s.lo IS NOT NULL AND (s.lo < s.hi OR b.bin = 0)
UNION ALL
SELECT 'precipitation' AS column_name, CAST(b.bin AS INTEGER) AS bin,
    CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 30) END AS lower,
    CASE WHEN s.lo = s.hi THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30) END AS upper,
    CAST((SELECT count(*) FROM weather_hourly w WHERE w.precipitation IS NOT NULL AND (
        (s.lo = s.hi) OR
        (w.precipitation >= s.lo + b.bin * ((s.hi - s.lo) / 30) AND w.precipitation < s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30)) OR
        (b.bin = 29 AND w.precipitation = s.hi))) AS BIGINT) AS n
FROM (SELECT CAST(min(precipitation) AS DOUBLE) AS lo, CAST(max(precipitation) AS DOUBLE) AS hi FROM weather_hourly) s,
     (SELECT range AS bin FROM range(30)) b
WHERE s.lo IS NOT NULL AND (s.lo < s.hi OR b.bin = 0)
UNION ALL
SELECT 'rain' AS column_name, CAST(b.bin AS INTEGER) AS bin,
    CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 30) END AS lower,
    CASE WHEN s.lo = s.hi THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30) END AS upper,
    CAST((SELECT count(*) FROM weather_hourly w WHERE w.rain IS NOT NULL AND (
        (s.lo = s.hi) OR
        (w.rain >= s.lo + b.bin * ((s.hi - s.lo) / 30) AND w.rain < s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30)) OR
        (b.bin = 29 AND w.rain = s.hi))) AS BIGINT) AS n
FROM (SELECT CAST(min(rain) AS DOUBLE) AS lo, CAST(max(rain) AS DOUBLE) AS hi FROM weather_hourly) s,
     (SELECT range AS bin FROM range(30)) b
WHERE s.lo IS NOT NULL AND (s.lo < s.hi OR b.bin = 0)
UNION ALL
SELECT 'snowfall' AS column_name, CAST(b.bin AS INTEGER) AS bin,
    CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 30) END AS lower,
    CASE WHEN s.lo = s.hi THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30) END AS upper,
    CAST((SELECT count(*) FROM weather_hourly w WHERE w.snowfall IS NOT NULL AND (
        (s.lo = s.hi) OR
        (w.snowfall >= s.lo + b.bin * ((s.hi - s.lo) / 30) AND w.snowfall < s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30)) OR
        (b.bin = 29 AND w.snowfall = s.hi))) AS BIGINT) AS n
FROM (SELECT CAST(min(snowfall) AS DOUBLE) AS lo, CAST(max(snowfall) AS DOUBLE) AS hi FROM weather_hourly) s,
     (SELECT range AS bin FROM range(30)) b
WHERE s.lo IS NOT NULL AND (s.lo < s.hi OR b.bin = 0)
UNION ALL
SELECT 'weather_code' AS column_name, CAST(b.bin AS INTEGER) AS bin,
    CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 30) END AS lower,
    CASE WHEN s.lo = s.hi THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30) END AS upper,
    CAST((SELECT count(*) FROM weather_hourly w WHERE w.weather_code IS NOT NULL AND (
        (s.lo = s.hi) OR
        (w.weather_code >= s.lo + b.bin * ((s.hi - s.lo) / 30) AND w.weather_code < s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30)) OR
        (b.bin = 29 AND w.weather_code = s.hi))) AS BIGINT) AS n
FROM (SELECT CAST(min(weather_code) AS DOUBLE) AS lo, CAST(max(weather_code) AS DOUBLE) AS hi FROM weather_hourly) s,
     (SELECT range AS bin FROM range(30)) b
WHERE s.lo IS NOT NULL AND (s.lo < s.hi OR b.bin = 0)
UNION ALL
SELECT 'surface_pressure' AS column_name, CAST(b.bin AS INTEGER) AS bin,
    CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 30) END AS lower,
    CASE WHEN s.lo = s.hi THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30) END AS upper,
    CAST((SELECT count(*) FROM weather_hourly w WHERE w.surface_pressure IS NOT NULL AND (
        (s.lo = s.hi) OR
        (w.surface_pressure >= s.lo + b.bin * ((s.hi - s.lo) / 30) AND w.surface_pressure < s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30)) OR
        (b.bin = 29 AND w.surface_pressure = s.hi))) AS BIGINT) AS n
FROM (SELECT CAST(min(surface_pressure) AS DOUBLE) AS lo, CAST(max(surface_pressure) AS DOUBLE) AS hi FROM weather_hourly) s,
     (SELECT range AS bin FROM range(30)) b
WHERE s.lo IS NOT NULL AND (s.lo < s.hi OR b.bin = 0)
UNION ALL
SELECT 'cloud_cover' AS column_name, CAST(b.bin AS INTEGER) AS bin,
    CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 30) END AS lower,
    CASE WHEN s.lo = s.hi THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30) END AS upper,
    CAST((SELECT count(*) FROM weather_hourly w WHERE w.cloud_cover IS NOT NULL AND (
        (s.lo = s.hi) OR
        (w.cloud_cover >= s.lo + b.bin * ((s.hi - s.lo) / 30) AND w.cloud_cover < s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30)) OR
        (b.bin = 29 AND w.cloud_cover = s.hi))) AS BIGINT) AS n
FROM (SELECT CAST(min(cloud_cover) AS DOUBLE) AS lo, CAST(max(cloud_cover) AS DOUBLE) AS hi FROM weather_hourly) s,
     (SELECT range AS bin FROM range(30)) b
WHERE s.lo IS NOT NULL AND (s.lo < s.hi OR b.bin = 0)
UNION ALL
SELECT 'cloud_cover_low' AS column_name, CAST(b.bin AS INTEGER) AS bin,
    CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 30) END AS lower,
    CASE WHEN s.lo = s.hi THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30) END AS upper,
    CAST((SELECT count(*) FROM weather_hourly w WHERE w.cloud_cover_low IS NOT NULL AND (
        (s.lo = s.hi) OR
        (w.cloud_cover_low >= s.lo + b.bin * ((s.hi - s.lo) / 30) AND w.cloud_cover_low < s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30)) OR
        (b.bin = 29 AND w.cloud_cover_low = s.hi))) AS BIGINT) AS n
FROM (SELECT CAST(min(cloud_cover_low) AS DOUBLE) AS lo, CAST(max(cloud_cover_low) AS DOUBLE) AS hi FROM weather_hourly) s,
     (SELECT range AS bin FROM range(30)) b
WHERE s.lo IS NOT NULL AND (s.lo < s.hi OR b.bin = 0)
UNION ALL
SELECT 'wind_speed_10m' AS column_name, CAST(b.bin AS INTEGER) AS bin,
    CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 30) END AS lower,
    CASE WHEN s.lo = s.hi THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30) END AS upper,
    CAST((SELECT count(*) FROM weather_hourly w WHERE w.wind_speed_10m IS NOT NULL AND (
        (s.lo = s.hi) OR
        (w.wind_speed_10m >= s.lo + b.bin * ((s.hi - s.lo) / 30) AND w.wind_speed_10m < s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30)) OR
        (b.bin = 29 AND w.wind_speed_10m = s.hi))) AS BIGINT) AS n
FROM (SELECT CAST(min(wind_speed_10m) AS DOUBLE) AS lo, CAST(max(wind_speed_10m) AS DOUBLE) AS hi FROM weather_hourly) s,
     (SELECT range AS bin FROM range(30)) b
WHERE s.lo IS NOT NULL AND (s.lo < s.hi OR b.bin = 0)
UNION ALL
SELECT 'wind_speed_100m' AS column_name, CAST(b.bin AS INTEGER) AS bin,
    CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 30) END AS lower,
    CASE WHEN s.lo = s.hi THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30) END AS upper,
    CAST((SELECT count(*) FROM weather_hourly w WHERE w.wind_speed_100m IS NOT NULL AND (
        (s.lo = s.hi) OR
        (w.wind_speed_100m >= s.lo + b.bin * ((s.hi - s.lo) / 30) AND w.wind_speed_100m < s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30)) OR
        (b.bin = 29 AND w.wind_speed_100m = s.hi))) AS BIGINT) AS n
FROM (SELECT CAST(min(wind_speed_100m) AS DOUBLE) AS lo, CAST(max(wind_speed_100m) AS DOUBLE) AS hi FROM weather_hourly) s,
     (SELECT range AS bin FROM range(30)) b
WHERE s.lo IS NOT NULL AND (s.lo < s.hi OR b.bin = 0)
UNION ALL
SELECT 'wind_direction_10m' AS column_name, CAST(b.bin AS INTEGER) AS bin,
    CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 30) END AS lower,
    CASE WHEN s.lo = s.hi THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30) END AS upper,
    CAST((SELECT count(*) FROM weather_hourly w WHERE w.wind_direction_10m IS NOT NULL AND (
        (s.lo = s.hi) OR
        (w.wind_direction_10m >= s.lo + b.bin * ((s.hi - s.lo) / 30) AND w.wind_direction_10m < s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30)) OR
        (b.bin = 29 AND w.wind_direction_10m = s.hi))) AS BIGINT) AS n
FROM (SELECT CAST(min(wind_direction_10m) AS DOUBLE) AS lo, CAST(max(wind_direction_10m) AS DOUBLE) AS hi FROM weather_hourly) s,
     (SELECT range AS bin FROM range(30)) b
WHERE s.lo IS NOT NULL AND (s.lo < s.hi OR b.bin = 0)
UNION ALL
SELECT 'wind_direction_100m' AS column_name, CAST(b.bin AS INTEGER) AS bin,
    CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 30) END AS lower,
    CASE WHEN s.lo = s.hi THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30) END AS upper,
    CAST((SELECT count(*) FROM weather_hourly w WHERE w.wind_direction_100m IS NOT NULL AND (
        (s.lo = s.hi) OR
        (w.wind_direction_100m >= s.lo + b.bin * ((s.hi - s.lo) / 30) AND w.wind_direction_100m < s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30)) OR
        (b.bin = 29 AND w.wind_direction_100m = s.hi))) AS BIGINT) AS n
FROM (SELECT CAST(min(wind_direction_100m) AS DOUBLE) AS lo, CAST(max(wind_direction_100m) AS DOUBLE) AS hi FROM weather_hourly) s,
     (SELECT range AS bin FROM range(30)) b
WHERE s.lo IS NOT NULL AND (s.lo < s.hi OR b.bin = 0)
UNION ALL
SELECT 'wind_gusts_10m' AS column_name, CAST(b.bin AS INTEGER) AS bin,
    CASE WHEN s.lo = s.hi THEN s.lo ELSE s.lo + b.bin * ((s.hi - s.lo) / 30) END AS lower,
    CASE WHEN s.lo = s.hi THEN s.hi ELSE s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30) END AS upper,
    CAST((SELECT count(*) FROM weather_hourly w WHERE w.wind_gusts_10m IS NOT NULL AND (
        (s.lo = s.hi) OR
        (w.wind_gusts_10m >= s.lo + b.bin * ((s.hi - s.lo) / 30) AND w.wind_gusts_10m < s.lo + (b.bin + 1) * ((s.hi - s.lo) / 30)) OR
        (b.bin = 29 AND w.wind_gusts_10m = s.hi))) AS BIGINT) AS n
FROM (SELECT CAST(min(wind_gusts_10m) AS DOUBLE) AS lo, CAST(max(wind_gusts_10m) AS DOUBLE) AS hi FROM weather_hourly) s,
     (SELECT range AS bin FROM range(30)) b
WHERE s.lo IS NOT NULL AND (s.lo < s.hi OR b.bin = 0)
