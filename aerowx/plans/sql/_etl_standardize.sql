etl_codes AS (
    SELECT 'airline' AS column_name, label, dense_rank() OVER (ORDER BY label) - 1 AS code
    FROM (SELECT DISTINCT airline AS label FROM clean_flights WHERE airline IS NOT NULL)
    UNION ALL
    SELECT 'airline_code' AS column_name, label, dense_rank() OVER (ORDER BY label) - 1 AS code
    FROM (SELECT DISTINCT airline_code AS label FROM clean_flights WHERE airline_code IS NOT NULL)
    UNION ALL
    SELECT 'origin' AS column_name, label, dense_rank() OVER (ORDER BY label) - 1 AS code
    FROM (SELECT DISTINCT origin AS label FROM clean_flights WHERE origin IS NOT NULL)
    UNION ALL
    SELECT 'dest' AS column_name, label, dense_rank() OVER (ORDER BY label) - 1 AS code
    FROM (SELECT DISTINCT dest AS label FROM clean_flights WHERE dest IS NOT NULL)
),
city_list AS (
    SELECT * FROM (VALUES (0, 'Port Aldren, NW'), (1, 'Kestrel Bay, SE'), (2, 'Dunmore/Vale, CR'), (3, 'Highcrest, MT'), (4, 'Corvan Harbor, EA'), (5, 'Ashby Falls, NC'), (6, 'Tollridge, TX'), (7, 'Marisol Beach, CA'), (8, 'Brenholt, DC'), (9, 'Sunmesa, AZ')) AS t(pos, city)
),
std_etl AS (
    SELECT CAST(strftime(c.fl_date, '%Y%m%d') AS BIGINT) AS fl_date,
        c.airline,
        c.airline_code,
        c.dot_code,
        c.fl_number,
        c.origin,
        c.origin_city,
        c.dest,
        c.dest_city,
        c.crs_dep_time,
        CAST(trunc(CASE WHEN c.cancelled = 1 THEN coalesce(c.dep_time, 0) ELSE c.dep_time END) AS BIGINT) AS dep_time,
        CAST(trunc(CASE WHEN c.cancelled = 1 THEN coalesce(c.dep_delay, 0) ELSE c.dep_delay END) AS BIGINT) AS dep_delay,
        CAST(trunc(CASE WHEN c.cancelled = 1 THEN coalesce(c.taxi_out, 0) ELSE c.taxi_out END) AS BIGINT) AS taxi_out,
        CAST(trunc(CASE WHEN c.cancelled = 1 THEN coalesce(c.wheels_off, 0) ELSE c.wheels_off END) AS BIGINT) AS wheels_off,
        CAST(trunc(CASE WHEN c.cancelled = 1 THEN coalesce(c.wheels_on, 0) ELSE c.wheels_on END) AS BIGINT) AS wheels_on,
        CAST(trunc(CASE WHEN c.cancelled = 1 THEN coalesce(c.taxi_in, 0) ELSE c.taxi_in END) AS BIGINT) AS taxi_in,
        c.crs_arr_time,
        CAST(trunc(CASE WHEN c.cancelled = 1 THEN coalesce(c.arr_time, 0) ELSE c.arr_time END) AS BIGINT) AS arr_time,
        CAST(trunc(CASE WHEN c.cancelled = 1 THEN coalesce(c.arr_delay, 0) ELSE c.arr_delay END) AS BIGINT) AS arr_delay,
        CAST(trunc(c.cancelled) AS BIGINT) AS cancelled,
        CAST(trunc(c.diverted) AS BIGINT) AS diverted,
        CAST(trunc(c.crs_elapsed_time) AS BIGINT) AS crs_elapsed_time,
        CAST(trunc(CASE WHEN c.cancelled = 1 THEN coalesce(c.elapsed_time, 0) ELSE c.elapsed_time END) AS BIGINT) AS elapsed_time,
        CAST(trunc(CASE WHEN c.cancelled = 1 THEN coalesce(c.air_time, 0) ELSE c.air_time END) AS BIGINT) AS air_time,
        CAST(trunc(c.distance) AS BIGINT) AS distance,
        CAST(trunc(c.delay_due_carrier) AS BIGINT) AS delay_due_carrier,
        CAST(trunc(c.delay_due_weather) AS BIGINT) AS delay_due_weather,
        CAST(trunc(c.delay_due_nas) AS BIGINT) AS delay_due_nas,
        CAST(trunc(c.delay_due_security) AS BIGINT) AS delay_due_security,
        CAST(trunc(c.delay_due_late_aircraft) AS BIGINT) AS delay_due_late_aircraft,
        ka.code AS airline_encode, kc.code AS airline_code_encode,
        ko.code AS origin_encode, kd.code AS dest_encode,
        CAST(po.pos AS BIGINT) AS origin_cities_encode, CAST(pd.pos AS BIGINT) AS dest_cities_encode
    FROM clean_flights c
    LEFT JOIN etl_codes ka ON ka.column_name = 'airline' AND ka.label = c.airline
    LEFT JOIN etl_codes kc ON kc.column_name = 'airline_code' AND kc.label = c.airline_code
    LEFT JOIN etl_codes ko ON ko.column_name = 'origin' AND ko.label = c.origin
    LEFT JOIN etl_codes kd ON kd.column_name = 'dest' AND kd.label = c.dest
    LEFT JOIN city_list po ON po.city = c.origin_city
    LEFT JOIN city_list pd ON pd.city = c.dest_city
)
