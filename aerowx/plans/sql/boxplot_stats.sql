-- include: _clean_chain
SELECT 'dep_delay' AS column_name, q1, med AS median, q3,
    (SELECT min(dep_delay)::DOUBLE FROM clean_flights WHERE dep_delay >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
    (SELECT max(dep_delay)::DOUBLE FROM clean_flights WHERE dep_delay <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE dep_delay < q1 - 1.5 * (q3 - q1) OR dep_delay > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(dep_delay::DOUBLE, 0.25) AS q1, quantile_cont(dep_delay::DOUBLE, 0.5) AS med,
             quantile_cont(dep_delay::DOUBLE, 0.75) AS q3 FROM clean_flights)
UNION ALL
SELECT 'arr_delay' AS column_name, q1, med AS median, q3,
    (SELECT min(arr_delay)::DOUBLE FROM clean_flights WHERE arr_delay >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
    (SELECT max(arr_delay)::DOUBLE FROM clean_flights WHERE arr_delay <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
    (SELECT CAST(count(*) AS BIGINT) FROM clean_flights WHERE arr_delay < q1 - 1.5 * (q3 - q1) OR arr_delay > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(arr_delay::DOUBLE, 0.25) AS q1, quantile_cont(arr_delay::DOUBLE, 0.5) AS med,
             quantile_cont(arr_delay::DOUBLE, 0.75) AS q3 FROM clean_flights)
