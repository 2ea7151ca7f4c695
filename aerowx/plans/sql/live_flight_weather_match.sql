WITH city_sites AS (
    SELECT * FROM (VALUES (0, 'Port Aldren, NW'), (1, 'Kestrel Bay, SE'), (2, 'Dunmore/Vale, CR'), (3, 'Highcrest, MT'), (4, 'Corvan Harbor, EA'), (5, 'Ashby Falls, NC'), (6, 'Tollridge, TX'), (7, 'Marisol Beach, CA'), (8, 'Brenholt, DC'), (9, 'Sunmesa, AZ')) AS t(site, city)
)
SELECT f.fl_date, f.airline_code, f.fl_number, f.origin, f.dest, f.crs_dep_time, f.dep_delay, f.cancelled,
    w.time AS weather_time, w.temperature_2m, w.precipitation, w.snowfall, w.wind_speed_10m, w.weather_code
FROM flights_raw f
JOIN city_sites o ON o.city = f.origin_city
JOIN city_sites d ON d.city = f.dest_city
LEFT JOIN weather_hourly w ON w.location_id = o.site AND CAST(w.time AS DATE) = f.fl_date
    AND w.time = date_trunc('hour', w.time) AND hour(w.time) = f.crs_dep_time // 100
