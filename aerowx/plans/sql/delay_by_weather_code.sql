-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT origin_weather_code_wmo_code,
    CASE WHEN origin_weather_code_wmo_code = 0 THEN 'Cerah'
         WHEN origin_weather_code_wmo_code BETWEEN 1 AND 3 THEN 'Berawan'
         WHEN origin_weather_code_wmo_code BETWEEN 45 AND 48 THEN 'Kabut (Fog)'
         WHEN origin_weather_code_wmo_code BETWEEN 51 AND 67 THEN 'Gerimis/Hujan Ringan'
         WHEN origin_weather_code_wmo_code BETWEEN 71 AND 77 THEN 'Salju'
         WHEN origin_weather_code_wmo_code >= 95 THEN 'Badai Petir (Thunderstorm)'
         ELSE 'Lainnya' END AS deskripsi_cuaca,
    avg(dep_delay) AS avg_delay, CAST(sum(cancelled) AS BIGINT) AS total_batal
FROM fact GROUP BY origin_weather_code_wmo_code
ORDER BY avg_delay DESC NULLS FIRST, origin_weather_code_wmo_code NULLS LAST
