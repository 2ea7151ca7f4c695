top_origin AS (
    SELECT origin_city FROM flights_raw WHERE origin_city IS NOT NULL
    GROUP BY origin_city ORDER BY count(*) DESC, origin_city LIMIT 10
),
top_dest AS (
    SELECT dest_city FROM flights_raw WHERE dest_city IS NOT NULL
    GROUP BY dest_city ORDER BY count(*) DESC, dest_city LIMIT 10
),
top_flights AS (
    SELECT * FROM flights_raw
    WHERE origin_city IN (SELECT origin_city FROM top_origin)
      AND dest_city IN (SELECT dest_city FROM top_dest)
),
clean_flights AS (
    SELECT fl_date,
        airline,
        airline_code,
        dot_code,
        fl_number,
        origin,
        origin_city,
        dest,
        dest_city,
        crs_dep_time,
        dep_time,
        dep_delay,
        taxi_out,
        wheels_off,
        wheels_on,
        taxi_in,
        crs_arr_time,
        arr_time,
        arr_delay,
        cancelled,
        diverted,
        crs_elapsed_time,
        elapsed_time,
        air_time,
        distance,
        coalesce(delay_due_carrier, 0) AS delay_due_carrier,
        coalesce(delay_due_weather, 0) AS delay_due_weather,
        coalesce(delay_due_nas, 0) AS delay_due_nas,
        coalesce(delay_due_security, 0) AS delay_due_security,
        coalesce(delay_due_late_aircraft, 0) AS delay_due_late_aircraft
    FROM top_flights
    WHERE NOT (cancelled IS NOT DISTINCT FROM 0 AND (dep_time IS NULL OR dep_delay IS NULL OR taxi_out IS NULL OR wheels_off IS NULL OR wheels_on IS NULL OR taxi_in IS NULL OR arr_time IS NULL OR arr_delay IS NULL OR air_time IS NULL OR elapsed_time IS NULL))
)
