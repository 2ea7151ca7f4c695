elt_codes AS (
    SELECT 'airline' AS column_name, label, dense_rank() OVER (ORDER BY label) - 1 AS code
    FROM (SELECT DISTINCT airline AS label FROM clean_flights WHERE airline IS NOT NULL)
    UNION ALL
    SELECT 'origin' AS column_name, label, dense_rank() OVER (ORDER BY label) - 1 AS code
    FROM (SELECT DISTINCT origin AS label FROM clean_flights WHERE origin IS NOT NULL)
    UNION ALL
    SELECT 'dest' AS column_name, label, dense_rank() OVER (ORDER BY label) - 1 AS code
    FROM (SELECT DISTINCT dest AS label FROM clean_flights WHERE dest IS NOT NULL)
),
site_map AS (
    SELECT c.city, s.location_id
    FROM (SELECT location_id, row_number() OVER (ORDER BY location_id) - 1 AS pos
          FROM (SELECT DISTINCT location_id FROM weather_hourly WHERE location_id IS NOT NULL)) s
    JOIN (SELECT * FROM (VALUES (0, 'Port Aldren, NW'), (1, 'Kestrel Bay, SE'), (2, 'Dunmore/Vale, CR'),
          (3, 'Highcrest, MT'), (4, 'Corvan Harbor, EA'), (5, 'Ashby Falls, NC'), (6, 'Tollridge, TX'),
          (7, 'Marisol Beach, CA'), (8, 'Brenholt, DC'), (9, 'Sunmesa, AZ')) AS t(pos, city)) c ON c.pos = s.pos
),
elt_named AS (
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
        CAST(round(CASE WHEN c.cancelled = 1 THEN coalesce(c.dep_time, 0) ELSE c.dep_time END) AS BIGINT) AS dep_time,
        CAST(round(CASE WHEN c.cancelled = 1 THEN coalesce(c.dep_delay, 0) ELSE c.dep_delay END) AS BIGINT) AS dep_delay,
        CAST(round(CASE WHEN c.cancelled = 1 THEN coalesce(c.taxi_out, 0) ELSE c.taxi_out END) AS BIGINT) AS taxi_out,
        CAST(round(CASE WHEN c.cancelled = 1 THEN coalesce(c.wheels_off, 0) ELSE c.wheels_off END) AS BIGINT) AS wheels_off,
        CAST(round(CASE WHEN c.cancelled = 1 THEN coalesce(c.wheels_on, 0) ELSE c.wheels_on END) AS BIGINT) AS wheels_on,
        CAST(round(CASE WHEN c.cancelled = 1 THEN coalesce(c.taxi_in, 0) ELSE c.taxi_in END) AS BIGINT) AS taxi_in,
        c.crs_arr_time,
        CAST(round(CASE WHEN c.cancelled = 1 THEN coalesce(c.arr_time, 0) ELSE c.arr_time END) AS BIGINT) AS arr_time,
        CAST(round(CASE WHEN c.cancelled = 1 THEN coalesce(c.arr_delay, 0) ELSE c.arr_delay END) AS BIGINT) AS arr_delay,
        CAST(round(c.cancelled) AS BIGINT) AS cancelled,
        CAST(round(c.diverted) AS BIGINT) AS diverted,
        CAST(round(c.crs_elapsed_time) AS BIGINT) AS crs_elapsed_time,
        CAST(round(CASE WHEN c.cancelled = 1 THEN coalesce(c.elapsed_time, 0) ELSE c.elapsed_time END) AS BIGINT) AS elapsed_time,
        CAST(round(CASE WHEN c.cancelled = 1 THEN coalesce(c.air_time, 0) ELSE c.air_time END) AS BIGINT) AS air_time,
        CAST(round(c.distance) AS BIGINT) AS distance,
        CAST(round(c.delay_due_carrier) AS BIGINT) AS delay_due_carrier,
        CAST(round(c.delay_due_weather) AS BIGINT) AS delay_due_weather,
        CAST(round(c.delay_due_nas) AS BIGINT) AS delay_due_nas,
        CAST(round(c.delay_due_security) AS BIGINT) AS delay_due_security,
        CAST(round(c.delay_due_late_aircraft) AS BIGINT) AS delay_due_late_aircraft,
        ka.code AS airlines_encode, ko.code AS origin_encode, kd.code AS dest_encode,
        po.location_id AS origin_cities_encode, pd.location_id AS dest_cities_encode
    FROM clean_flights c
    LEFT JOIN elt_codes ka ON ka.column_name = 'airline' AND ka.label = c.airline
    LEFT JOIN elt_codes ko ON ko.column_name = 'origin' AND ko.label = c.origin
    LEFT JOIN elt_codes kd ON kd.column_name = 'dest' AND kd.label = c.dest
    LEFT JOIN site_map po ON po.city = c.origin_city
    LEFT JOIN site_map pd ON pd.city = c.dest_city
),
code_min AS (
    SELECT airline_code, min(airlines_encode) AS airline_code_encode
    FROM elt_named WHERE airline_code IS NOT NULL GROUP BY airline_code
),
std_elt AS (
    SELECT n.* EXCLUDE (airlines_encode, origin_encode, dest_encode, origin_cities_encode, dest_cities_encode),
        n.airlines_encode, m.airline_code_encode, n.origin_encode, n.dest_encode,
        n.origin_cities_encode, n.dest_cities_encode
    FROM elt_named n LEFT JOIN code_min m ON m.airline_code = n.airline_code
)
