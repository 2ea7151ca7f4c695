-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT airline, year, month, CAST(flights AS BIGINT) AS flights, CAST(cancelled AS BIGINT) AS cancelled,
    CAST(operated AS BIGINT) AS operated,
    CASE WHEN operated > 0 THEN CAST(sign(100 * on_time) * ((200 * abs(100 * on_time) + (operated)) // (2 * (operated))) AS DOUBLE) / 100 END AS on_time_pct,
    avg_arr_delay
FROM (
    SELECT a.airline, CAST(f.date_key // 10000 AS INTEGER) AS year, CAST((f.date_key // 100) % 100 AS INTEGER) AS month,
        count(*) AS flights, sum(f.cancelled) AS cancelled,
        count(*) FILTER (WHERE f.cancelled = 0) AS operated,
        count(*) FILTER (WHERE f.cancelled = 0 AND f.dep_delay <= 0) AS on_time,
        avg(f.arr_delay) FILTER (WHERE f.cancelled = 0) AS avg_arr_delay
    FROM fact f JOIN dim_airline a ON a.airline_key = f.airline_key
    GROUP BY 1, 2, 3
)
