dim_airline AS (
    SELECT airline_encode AS airline_key, min(airline) AS airline, min(airline_code) AS airline_code
    FROM wide WHERE airline_encode IS NOT NULL GROUP BY airline_encode
),
dim_origin_city AS (
    SELECT origin_cities_encode AS origin_city_key, min(origin_city) AS origin_city, min(origin) AS origin
    FROM wide WHERE origin_cities_encode IS NOT NULL GROUP BY origin_cities_encode
),
dim_dest_city AS (
    SELECT dest_cities_encode AS dest_city_key, min(dest_city) AS dest_city, min(dest) AS dest
    FROM wide WHERE dest_cities_encode IS NOT NULL GROUP BY dest_cities_encode
),
fact AS (
    SELECT *, fl_date AS date_key, airline_encode AS airline_key,
        origin_cities_encode AS origin_city_key, dest_cities_encode AS dest_city_key
    FROM wide
)
