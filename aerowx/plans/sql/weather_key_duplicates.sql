SELECT location_id, time, CAST(count(*) AS BIGINT) AS copies FROM weather_hourly GROUP BY location_id, time HAVING count(*) > 1
