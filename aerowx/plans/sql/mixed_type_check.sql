SELECT 'airline' AS column, num AS numeric_like, oth AS other, CASE WHEN num > 0 AND oth > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE regexp_full_match(airline, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS num,
             CAST(count(*) FILTER (WHERE NOT regexp_full_match(airline, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS oth FROM flights_raw)
UNION ALL
SELECT 'airline_dot' AS column, num AS numeric_like, oth AS other, CASE WHEN num > 0 AND oth > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE regexp_full_match(airline_dot, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS num,
             CAST(count(*) FILTER (WHERE NOT regexp_full_match(airline_dot, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS oth FROM flights_raw)
UNION ALL
SELECT 'airline_code' AS column, num AS numeric_like, oth AS other, CASE WHEN num > 0 AND oth > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE regexp_full_match(airline_code, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS num,
             CAST(count(*) FILTER (WHERE NOT regexp_full_match(airline_code, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS oth FROM flights_raw)
UNION ALL
SELECT 'origin' AS column, num AS numeric_like, oth AS other, CASE WHEN num > 0 AND oth > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE regexp_full_match(origin, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS num,
             CAST(count(*) FILTER (WHERE NOT regexp_full_match(origin, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS oth FROM flights_raw)
UNION ALL
SELECT 'origin_city' AS column, num AS numeric_like, oth AS other, CASE WHEN num > 0 AND oth > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE regexp_full_match(origin_city, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS num,
             CAST(count(*) FILTER (WHERE NOT regexp_full_match(origin_city, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS oth FROM flights_raw)
UNION ALL
SELECT 'dest' AS column, num AS numeric_like, oth AS other, CASE WHEN num > 0 AND oth > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE regexp_full_match(dest, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS num,
             CAST(count(*) FILTER (WHERE NOT regexp_full_match(dest, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS oth FROM flights_raw)
UNION ALL
SELECT 'dest_city' AS column, num AS numeric_like, oth AS other, CASE WHEN num > 0 AND oth > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE regexp_full_match(dest_city, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS num,
             CAST(count(*) FILTER (WHERE NOT regexp_full_match(dest_city, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS oth FROM flights_raw)
UNION ALL
SELECT 'cancellation_code' AS column, num AS numeric_like, oth AS other, CASE WHEN num > 0 AND oth > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM (SELECT CAST(count(*) FILTER (WHERE regexp_full_match(cancellation_code, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS num,
             CAST(count(*) FILTER (WHERE NOT regexp_full_match(cancellation_code, '-?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS oth FROM flights_raw)
