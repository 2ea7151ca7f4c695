-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT kategori_suhu, avg(dep_delay) AS avg_departure_delay, avg(arr_delay) AS avg_arrival_delay
FROM (SELECT dep_delay, arr_delay,
        CASE WHEN origin_temperature_2m_c < 0 THEN 'Beku (< 0°C)'
             WHEN origin_temperature_2m_c BETWEEN 0 AND 30 THEN 'Normal (0-30°C)'
             WHEN origin_temperature_2m_c > 30 THEN 'Panas (> 30°C)' END AS kategori_suhu
      FROM fact)
GROUP BY kategori_suhu
ORDER BY avg_departure_delay DESC NULLS FIRST, kategori_suhu NULLS LAST
