-- include: _clean_chain, _elt_standardize, _gold
airport_counts AS (
    SELECT 'dim_date' AS table_name, CAST(count(DISTINCT fl_date) AS BIGINT) AS row_count, CAST(6 AS INTEGER) AS column_count FROM gold
    UNION ALL SELECT 'dim_time', CAST(count(*) AS BIGINT), CAST(3 AS INTEGER)
        FROM (SELECT crs_dep_time_rounded AS t FROM gold UNION SELECT crs_arr_time_rounded FROM gold) WHERE t IS NOT NULL
    UNION ALL SELECT 'dim_airline', CAST(count(DISTINCT airline_code) AS BIGINT), CAST(5 AS INTEGER) FROM gold
    UNION ALL SELECT 'dim_airport', CAST(count(*) AS BIGINT), CAST(4 AS INTEGER)
        FROM (SELECT origin AS a FROM gold UNION SELECT dest FROM gold) WHERE a IS NOT NULL
    UNION ALL SELECT 'dim_weather', CAST(count(*) AS BIGINT), CAST(18 AS INTEGER)
        FROM (SELECT DISTINCT location_id, date, time_hour_minute FROM weather_std)
    UNION ALL SELECT 'fact_flight', CAST(count(*) AS BIGINT), CAST(37 AS INTEGER) FROM gold
)
SELECT * FROM airport_counts
