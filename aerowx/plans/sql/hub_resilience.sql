-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT tipe_bandara, avg_delay_all, avg_delay_hujan, avg_delay_hujan - avg_delay_all AS gap_dampak_cuaca
FROM (
    WITH city_counts AS (
    SELECT c.origin_city, count(*) AS flights
    FROM fact f JOIN dim_origin_city c ON c.origin_city_key = f.origin_city_key
    GROUP BY c.origin_city
),
threshold AS (SELECT quantile_cont(flights, 0.9) AS t FROM city_counts),
labelled AS (
    SELECT origin_city, flights, t AS threshold,
        CASE WHEN flights > t THEN 'Major Hub (Top 10%)' ELSE 'Small/Medium Airport' END AS tipe_bandara
    FROM city_counts, threshold
)
    SELECT l.tipe_bandara, avg(f.dep_delay) AS avg_delay_all,
        avg(CASE WHEN f.origin_precipitation_mm > 0 THEN f.dep_delay END) AS avg_delay_hujan
    FROM fact f JOIN dim_origin_city c ON c.origin_city_key = f.origin_city_key
    JOIN labelled l ON l.origin_city = c.origin_city
    GROUP BY l.tipe_bandara
)
