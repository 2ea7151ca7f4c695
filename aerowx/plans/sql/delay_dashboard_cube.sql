-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
named AS (
    SELECT a.airline, c.origin_city, f.date_key // 100 AS month, f.cancelled, f.dep_delay, f.arr_delay,
        CASE WHEN f.origin_precipitation_mm = 0 THEN '1. Cerah/Berawan (0 mm)'
             WHEN f.origin_precipitation_mm BETWEEN 0.1 AND 5 THEN '2. Hujan Ringan (0.1 - 5 mm)'
             WHEN f.origin_precipitation_mm > 5 THEN '3. Hujan Lebat (> 5 mm)' END AS kondisi_hujan
    FROM fact f LEFT JOIN dim_airline a USING (airline_key) LEFT JOIN dim_origin_city c USING (origin_city_key)
),
cube AS (
    SELECT concat_ws(',', CASE WHEN grouping(airline) = 0 THEN 'airline' END, CASE WHEN grouping(origin_city) = 0 THEN 'origin_city' END,
            CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(kondisi_hujan) = 0 THEN 'kondisi_hujan' END) AS grouped_by,
        airline, origin_city, month, kondisi_hujan, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancelled,
        count(*) FILTER (cancelled = 0) AS operated, count(*) FILTER (cancelled = 0 AND dep_delay <= 0) AS on_time,
        avg(dep_delay) FILTER (cancelled = 0) AS avg_dep_delay, avg(arr_delay) FILTER (cancelled = 0) AS avg_arr_delay
    FROM named GROUP BY CUBE (airline, origin_city, month, kondisi_hujan)
)
SELECT grouped_by, airline, origin_city, month, kondisi_hujan, flights, cancelled, operated,
    CAST((20000 * cancelled + flights) // (2 * flights) AS DOUBLE) / 100 AS cancelled_pct,
    CASE WHEN operated > 0 THEN CAST((20000 * on_time + operated) // (2 * operated) AS DOUBLE) / 100 END AS on_time_pct,
    avg_dep_delay, avg_arr_delay
FROM cube WHERE flights > 0
