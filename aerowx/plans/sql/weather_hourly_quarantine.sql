SELECT w.*,
    CASE WHEN (SELECT count(*) FROM weather_hourly x WHERE x.location_id = w.location_id AND x.time = w.time) > 1
         THEN 'repeated_key' ELSE 'unknown_site' END AS reason
FROM weather_hourly w
WHERE (SELECT count(*) FROM weather_hourly x WHERE x.location_id = w.location_id AND x.time = w.time) > 1
   OR w.location_id NOT IN (SELECT location_id FROM weather_sites)
