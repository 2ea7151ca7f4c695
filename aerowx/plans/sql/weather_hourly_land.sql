SELECT location_id, time, temperature_2m, precipitation, rain, snowfall, weather_code, surface_pressure, cloud_cover, cloud_cover_low, wind_speed_10m, wind_speed_100m, wind_direction_10m, wind_direction_100m, wind_gusts_10m FROM weather_hourly w
WHERE (SELECT count(*) FROM weather_hourly x WHERE x.location_id = w.location_id AND x.time = w.time) = 1
  AND w.location_id IN (SELECT location_id FROM weather_sites)
