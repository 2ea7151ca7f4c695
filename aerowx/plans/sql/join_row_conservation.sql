-- include: _clean_chain, _etl_standardize, _weather_feed
counts AS (
    SELECT (SELECT count(*) FROM std_etl) AS n0,
        (SELECT count(*) FROM std_etl s LEFT JOIN weather_feed o ON o.date = s.fl_date
            AND o.location_id = s.origin_cities_encode AND o.time_hour_minute = (s.crs_dep_time // 100) * 100) AS n1,
        (SELECT count(*) FROM std_etl s LEFT JOIN weather_feed o ON o.date = s.fl_date
            AND o.location_id = s.origin_cities_encode AND o.time_hour_minute = (s.crs_dep_time // 100) * 100
            LEFT JOIN weather_feed d ON d.date = s.fl_date AND d.location_id = s.dest_cities_encode
            AND d.time_hour_minute = (s.crs_arr_time // 100) * 100) AS n2
)
SELECT 'origin_weather' AS column, CAST(n0 AS BIGINT) AS rows_before, CAST(n1 AS BIGINT) AS rows_after,
    CASE WHEN n1 = n0 THEN 'PASS' WHEN n1 > n0 THEN 'WARNING' ELSE 'ERROR' END AS status FROM counts
UNION ALL
SELECT 'dest_weather', CAST(n1 AS BIGINT), CAST(n2 AS BIGINT),
    CASE WHEN n2 = n1 THEN 'PASS' WHEN n2 > n1 THEN 'WARNING' ELSE 'ERROR' END FROM counts
