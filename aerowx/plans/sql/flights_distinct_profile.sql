SELECT column_name, CAST(count(*) AS BIGINT) AS distinct_count, list_sort(list(value)) AS distinct_values
FROM (
    SELECT DISTINCT 'airline' AS column_name, airline AS value FROM flights_raw WHERE airline IS NOT NULL
    UNION
    SELECT DISTINCT 'airline_dot' AS column_name, airline_dot AS value FROM flights_raw WHERE airline_dot IS NOT NULL
    UNION
    SELECT DISTINCT 'airline_code' AS column_name, airline_code AS value FROM flights_raw WHERE airline_code IS NOT NULL
    UNION
    SELECT DISTINCT 'origin' AS column_name, origin AS value FROM flights_raw WHERE origin IS NOT NULL
    UNION
    SELECT DISTINCT 'origin_city' AS column_name, origin_city AS value FROM flights_raw WHERE origin_city IS NOT NULL
    UNION
    SELECT DISTINCT 'dest' AS column_name, dest AS value FROM flights_raw WHERE dest IS NOT NULL
    UNION
    SELECT DISTINCT 'dest_city' AS column_name, dest_city AS value FROM flights_raw WHERE dest_city IS NOT NULL
    UNION
    SELECT DISTINCT 'cancellation_code' AS column_name, cancellation_code AS value FROM flights_raw WHERE cancellation_code IS NOT NULL
) GROUP BY column_name
