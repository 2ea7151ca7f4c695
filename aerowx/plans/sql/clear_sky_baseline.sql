-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT a.airline, avg(f.dep_delay) AS baseline_delay_cerah, avg(f.taxi_out) AS baseline_taxi_cerah,
    CAST(count(*) AS BIGINT) AS total_flight_sample
FROM fact f JOIN dim_airline a ON a.airline_key = f.airline_key
WHERE f.origin_precipitation_mm = 0 AND f.origin_wind_speed_10m_kmh < 10
  AND f.origin_cloud_cover_percent < 20 AND f.origin_snowfall_cm = 0
GROUP BY a.airline HAVING count(*) > 100
ORDER BY baseline_delay_cerah, airline
