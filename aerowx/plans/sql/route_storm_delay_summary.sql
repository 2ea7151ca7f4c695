-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT o.origin_city, d.dest_city, CAST(count(*) AS BIGINT) AS flights,
    CAST(count(*) FILTER (WHERE coalesce(origin_precipitation_mm > 3 OR origin_wind_speed_10m_kmh > 35, false)) AS BIGINT) AS storm_flights,
    avg(f.dep_delay) FILTER (WHERE coalesce(origin_precipitation_mm > 3 OR origin_wind_speed_10m_kmh > 35, false)) AS storm_avg_dep_delay,
    avg(f.dep_delay) FILTER (WHERE NOT coalesce(origin_precipitation_mm > 3 OR origin_wind_speed_10m_kmh > 35, false)) AS calm_avg_dep_delay,
    CASE WHEN count(*) FILTER (WHERE coalesce(origin_precipitation_mm > 3 OR origin_wind_speed_10m_kmh > 35, false)) > 0
         THEN CAST(coalesce(sum(f.cancelled) FILTER (WHERE coalesce(origin_precipitation_mm > 3 OR origin_wind_speed_10m_kmh > 35, false)), 0) AS DOUBLE) / count(*) FILTER (WHERE coalesce(origin_precipitation_mm > 3 OR origin_wind_speed_10m_kmh > 35, false)) END
        AS storm_cancel_rate
FROM fact f JOIN dim_origin_city o ON o.origin_city_key = f.origin_city_key
JOIN dim_dest_city d ON d.dest_city_key = f.dest_city_key
GROUP BY o.origin_city, d.dest_city
