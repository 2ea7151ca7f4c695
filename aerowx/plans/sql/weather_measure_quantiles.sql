SELECT 'temperature_2m' AS column_name, CAST(unnest([0.001, 0.01, 0.5, 0.99, 0.999]) AS DOUBLE) AS p, unnest(quantile_cont(temperature_2m, [0.001, 0.01, 0.5, 0.99, 0.999])) AS value FROM weather_hourly
UNION ALL
SELECT 'surface_pressure' AS column_name, CAST(unnest([0.001, 0.01, 0.5, 0.99, 0.999]) AS DOUBLE) AS p, unnest(quantile_cont(surface_pressure, [0.001, 0.01, 0.5, 0.99, 0.999])) AS value FROM weather_hourly
UNION ALL
SELECT 'wind_speed_10m' AS column_name, CAST(unnest([0.001, 0.01, 0.5, 0.99, 0.999]) AS DOUBLE) AS p, unnest(quantile_cont(wind_speed_10m, [0.001, 0.01, 0.5, 0.99, 0.999])) AS value FROM weather_hourly
UNION ALL
SELECT 'wind_speed_100m' AS column_name, CAST(unnest([0.001, 0.01, 0.5, 0.99, 0.999]) AS DOUBLE) AS p, unnest(quantile_cont(wind_speed_100m, [0.001, 0.01, 0.5, 0.99, 0.999])) AS value FROM weather_hourly
UNION ALL
SELECT 'wind_gusts_10m' AS column_name, CAST(unnest([0.001, 0.01, 0.5, 0.99, 0.999]) AS DOUBLE) AS p, unnest(quantile_cont(wind_gusts_10m, [0.001, 0.01, 0.5, 0.99, 0.999])) AS value FROM weather_hourly
