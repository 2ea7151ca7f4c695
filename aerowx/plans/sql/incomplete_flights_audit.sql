-- include: _clean_chain
SELECT 'flown_missing' AS audit_class, CAST(count(*) FILTER (WHERE cancelled = 0 AND (dep_time IS NULL OR dep_delay IS NULL OR taxi_out IS NULL OR wheels_off IS NULL OR wheels_on IS NULL OR taxi_in IS NULL OR arr_time IS NULL OR arr_delay IS NULL OR air_time IS NULL OR elapsed_time IS NULL)) AS BIGINT) AS rows FROM top_flights
UNION ALL
SELECT 'cancelled_missing', CAST(count(*) FILTER (WHERE cancelled = 1 AND (dep_time IS NULL OR dep_delay IS NULL OR taxi_out IS NULL OR wheels_off IS NULL OR wheels_on IS NULL OR taxi_in IS NULL OR arr_time IS NULL OR arr_delay IS NULL OR air_time IS NULL OR elapsed_time IS NULL)) AS BIGINT) FROM top_flights
UNION ALL
SELECT 'cancelled_departed', CAST(count(*) FILTER (WHERE cancelled = 1 AND dep_time IS NOT NULL AND dep_delay IS NOT NULL AND taxi_out IS NOT NULL AND wheels_off IS NOT NULL AND wheels_on IS NOT NULL AND taxi_in IS NOT NULL) AS BIGINT) FROM top_flights
