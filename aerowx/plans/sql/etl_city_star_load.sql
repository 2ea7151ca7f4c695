-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT 'dim_airline' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(3 AS INTEGER) AS column_count FROM dim_airline
UNION ALL SELECT 'dim_origin_city', CAST(count(*) AS BIGINT), CAST(3 AS INTEGER) FROM dim_origin_city
UNION ALL SELECT 'dim_dest_city', CAST(count(*) AS BIGINT), CAST(3 AS INTEGER) FROM dim_dest_city
UNION ALL SELECT 'dim_date', CAST(count(DISTINCT fl_date) AS BIGINT), CAST(7 AS INTEGER) FROM wide
UNION ALL SELECT 'fact_flights', CAST(count(*) AS BIGINT), CAST(61 AS INTEGER) FROM wide
