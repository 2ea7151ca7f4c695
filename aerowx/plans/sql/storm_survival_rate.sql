-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT airline, total_flights_saat_badai, on_time_flights,
    CAST(sign(100 * on_time_flights) * ((200 * abs(100 * on_time_flights) + (total_flights_saat_badai)) // (2 * (total_flights_saat_badai))) AS DOUBLE) / 100 AS survival_rate_persen
FROM (
    SELECT a.airline, CAST(count(*) AS BIGINT) AS total_flights_saat_badai,
        CAST(count(*) FILTER (WHERE f.dep_delay <= 0) AS BIGINT) AS on_time_flights
    FROM fact f JOIN dim_airline a ON a.airline_key = f.airline_key
    WHERE coalesce(origin_precipitation_mm > 3 OR origin_wind_speed_10m_kmh > 35, false)
    GROUP BY a.airline HAVING count(*) > 50
)
ORDER BY survival_rate_persen DESC, airline
