-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
storms AS (
    SELECT DISTINCT location_id,
        date_diff('hour', TIMESTAMP '1970-01-01', strptime(CAST(date AS VARCHAR), '%Y%m%d')) + time_hour_minute // 100 AS hour
    FROM weather_feed WHERE precipitation_mm > 3 OR wind_speed_10m_kmh > 35
),
departures AS (
    SELECT *, date_diff('hour', TIMESTAMP '1970-01-01', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) + crs_dep_time // 100 AS hour FROM fact
),
hours AS (SELECT DISTINCT origin_city_key, hour FROM departures),
latest AS (
    SELECT h.origin_city_key, h.hour, max(s.hour) AS storm
    FROM hours h JOIN storms s ON s.location_id = h.origin_city_key AND s.hour <= h.hour GROUP BY ALL
)
SELECT c.origin_city, d.hour - l.storm AS hours_since_storm, count(*) AS flights, count(*) FILTER (d.cancelled = 1) AS cancelled,
    avg(d.dep_delay) FILTER (d.cancelled = 0) AS avg_dep_delay, avg(d.taxi_out) FILTER (d.cancelled = 0) AS avg_taxi_out
FROM departures d LEFT JOIN latest l ON l.origin_city_key = d.origin_city_key AND l.hour = d.hour
    LEFT JOIN dim_origin_city c ON c.origin_city_key = d.origin_city_key
GROUP BY ALL
