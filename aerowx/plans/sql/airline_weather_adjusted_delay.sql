-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
flown AS (
    SELECT *, avg(dep_delay) OVER (PARTITION BY origin_city_key, crs_dep_time // 100, deskripsi_cuaca) AS expected
    FROM (SELECT *, CASE WHEN origin_weather_code_wmo_code = 0 THEN 'Cerah'
                WHEN origin_weather_code_wmo_code BETWEEN 1 AND 3 THEN 'Berawan'
                WHEN origin_weather_code_wmo_code BETWEEN 45 AND 48 THEN 'Kabut (Fog)'
                WHEN origin_weather_code_wmo_code BETWEEN 51 AND 67 THEN 'Gerimis/Hujan Ringan'
                WHEN origin_weather_code_wmo_code BETWEEN 71 AND 77 THEN 'Salju'
                WHEN origin_weather_code_wmo_code >= 95 THEN 'Badai Petir (Thunderstorm)' ELSE 'Lainnya' END AS deskripsi_cuaca
          FROM fact WHERE cancelled = 0 AND dep_delay IS NOT NULL)
)
SELECT a.airline, f.deskripsi_cuaca, count(*) AS flights, avg(f.dep_delay) AS avg_dep_delay, avg(f.expected) AS expected_dep_delay
FROM flown f LEFT JOIN dim_airline a ON a.airline_key = f.airline_key GROUP BY ALL
