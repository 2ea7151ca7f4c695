-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched
SELECT 'origin' AS column, CAST(count(*) FILTER (WHERE origin_time IS NULL) AS BIGINT) AS missing,
    CASE WHEN count(*) FILTER (WHERE origin_time IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM wide
UNION ALL
SELECT 'dest', CAST(count(*) FILTER (WHERE dest_time IS NULL) AS BIGINT),
    CASE WHEN count(*) FILTER (WHERE dest_time IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END FROM wide
