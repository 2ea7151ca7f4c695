-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT origin_city, CAST(flights AS BIGINT) AS flights, CAST(threshold AS DOUBLE) AS threshold, tipe_bandara
FROM (WITH city_counts AS (
    SELECT c.origin_city, count(*) AS flights
    FROM fact f JOIN dim_origin_city c ON c.origin_city_key = f.origin_city_key
    GROUP BY c.origin_city
),
threshold AS (SELECT quantile_cont(flights, 0.9) AS t FROM city_counts),
labelled AS (
    SELECT origin_city, flights, t AS threshold,
        CASE WHEN flights > t THEN 'Major Hub (Top 10%)' ELSE 'Small/Medium Airport' END AS tipe_bandara
    FROM city_counts, threshold
) SELECT * FROM labelled)
