WITH texts AS (
    SELECT unnest(['airline', 'airline_code', 'origin', 'origin_city', 'dest', 'dest_city']) AS column_name,
        unnest([airline, airline_code, origin, origin_city, dest, dest_city]) AS spelling
    FROM flights_raw
),
counts AS (
    SELECT column_name, spelling, trim(regexp_replace(lower(spelling), '\s+', ' ', 'g')) AS label, count(*) AS row_count
    FROM texts WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT column_name, spelling, row_count, first_value(spelling) OVER (PARTITION BY column_name, label ORDER BY row_count DESC, spelling) AS main_spelling,
    CAST(sum(row_count) OVER (PARTITION BY column_name, label) AS BIGINT) AS label_rows
FROM counts QUALIFY count(*) OVER (PARTITION BY column_name, label) > 1
