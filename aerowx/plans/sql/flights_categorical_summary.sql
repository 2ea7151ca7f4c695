SELECT 'airline' AS column_name, CAST(count(airline) AS BIGINT) AS count, CAST(count(DISTINCT airline) AS BIGINT) AS unique,
    (SELECT airline FROM flights_raw WHERE airline IS NOT NULL GROUP BY airline ORDER BY count(*) DESC, airline LIMIT 1) AS top,
    (SELECT CAST(count(*) AS BIGINT) FROM flights_raw WHERE airline IS NOT NULL GROUP BY airline ORDER BY count(*) DESC, airline LIMIT 1) AS freq
FROM flights_raw
UNION ALL
SELECT 'airline_dot' AS column_name, CAST(count(airline_dot) AS BIGINT) AS count, CAST(count(DISTINCT airline_dot) AS BIGINT) AS unique,
    (SELECT airline_dot FROM flights_raw WHERE airline_dot IS NOT NULL GROUP BY airline_dot ORDER BY count(*) DESC, airline_dot LIMIT 1) AS top,
    (SELECT CAST(count(*) AS BIGINT) FROM flights_raw WHERE airline_dot IS NOT NULL GROUP BY airline_dot ORDER BY count(*) DESC, airline_dot LIMIT 1) AS freq
FROM flights_raw
UNION ALL
SELECT 'airline_code' AS column_name, CAST(count(airline_code) AS BIGINT) AS count, CAST(count(DISTINCT airline_code) AS BIGINT) AS unique,
    (SELECT airline_code FROM flights_raw WHERE airline_code IS NOT NULL GROUP BY airline_code ORDER BY count(*) DESC, airline_code LIMIT 1) AS top,
    (SELECT CAST(count(*) AS BIGINT) FROM flights_raw WHERE airline_code IS NOT NULL GROUP BY airline_code ORDER BY count(*) DESC, airline_code LIMIT 1) AS freq
FROM flights_raw
UNION ALL
SELECT 'origin' AS column_name, CAST(count(origin) AS BIGINT) AS count, CAST(count(DISTINCT origin) AS BIGINT) AS unique,
    (SELECT origin FROM flights_raw WHERE origin IS NOT NULL GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1) AS top,
    (SELECT CAST(count(*) AS BIGINT) FROM flights_raw WHERE origin IS NOT NULL GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1) AS freq
FROM flights_raw
UNION ALL
SELECT 'origin_city' AS column_name, CAST(count(origin_city) AS BIGINT) AS count, CAST(count(DISTINCT origin_city) AS BIGINT) AS unique,
    (SELECT origin_city FROM flights_raw WHERE origin_city IS NOT NULL GROUP BY origin_city ORDER BY count(*) DESC, origin_city LIMIT 1) AS top,
    (SELECT CAST(count(*) AS BIGINT) FROM flights_raw WHERE origin_city IS NOT NULL GROUP BY origin_city ORDER BY count(*) DESC, origin_city LIMIT 1) AS freq
FROM flights_raw
UNION ALL
SELECT 'dest' AS column_name, CAST(count(dest) AS BIGINT) AS count, CAST(count(DISTINCT dest) AS BIGINT) AS unique,
    (SELECT dest FROM flights_raw WHERE dest IS NOT NULL GROUP BY dest ORDER BY count(*) DESC, dest LIMIT 1) AS top,
    (SELECT CAST(count(*) AS BIGINT) FROM flights_raw WHERE dest IS NOT NULL GROUP BY dest ORDER BY count(*) DESC, dest LIMIT 1) AS freq
FROM flights_raw
UNION ALL
SELECT 'dest_city' AS column_name, CAST(count(dest_city) AS BIGINT) AS count, CAST(count(DISTINCT dest_city) AS BIGINT) AS unique,
    (SELECT dest_city FROM flights_raw WHERE dest_city IS NOT NULL GROUP BY dest_city ORDER BY count(*) DESC, dest_city LIMIT 1) AS top,
    (SELECT CAST(count(*) AS BIGINT) FROM flights_raw WHERE dest_city IS NOT NULL GROUP BY dest_city ORDER BY count(*) DESC, dest_city LIMIT 1) AS freq
FROM flights_raw
UNION ALL
SELECT 'cancellation_code' AS column_name, CAST(count(cancellation_code) AS BIGINT) AS count, CAST(count(DISTINCT cancellation_code) AS BIGINT) AS unique,
    (SELECT cancellation_code FROM flights_raw WHERE cancellation_code IS NOT NULL GROUP BY cancellation_code ORDER BY count(*) DESC, cancellation_code LIMIT 1) AS top,
    (SELECT CAST(count(*) AS BIGINT) FROM flights_raw WHERE cancellation_code IS NOT NULL GROUP BY cancellation_code ORDER BY count(*) DESC, cancellation_code LIMIT 1) AS freq
FROM flights_raw
