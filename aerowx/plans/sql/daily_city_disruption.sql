-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT c.origin_city, f.date_key, CAST(count(*) AS BIGINT) AS flights,
    CAST(sum(f.cancelled) AS BIGINT) AS cancelled,
    CAST(count(*) FILTER (WHERE coalesce(origin_precipitation_mm > 3 OR origin_wind_speed_10m_kmh > 35, false)) AS BIGINT) AS storm_flights,
    avg(f.dep_delay) AS avg_dep_delay, max(f.origin_wind_speed_10m_kmh) AS max_wind_kmh
FROM fact f JOIN dim_origin_city c ON c.origin_city_key = f.origin_city_key
GROUP BY c.origin_city, f.date_key
