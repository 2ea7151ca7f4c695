-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT airline, CAST(flights AS BIGINT) AS flights, CAST(wf AS BIGINT) AS weather_delayed_flights,
    CAST(total AS BIGINT) AS cause_delay_minutes, CAST(w AS BIGINT) AS weather_delay_minutes,
    CASE WHEN total <> 0 THEN CAST(sign(100 * w) * sign(total) * ((200 * abs(100 * w) + abs(total)) // (2 * abs(total))) AS DOUBLE) / 100 END
        AS weather_share_pct
FROM (
    SELECT a.airline, count(*) AS flights, count(*) FILTER (WHERE f.delay_due_weather > 0) AS wf,
        coalesce(sum(f.delay_due_carrier), 0) + coalesce(sum(f.delay_due_weather), 0) + coalesce(sum(f.delay_due_nas), 0)
            + coalesce(sum(f.delay_due_security), 0) + coalesce(sum(f.delay_due_late_aircraft), 0) AS total,
        coalesce(sum(f.delay_due_weather), 0) AS w
    FROM fact f JOIN dim_airline a ON a.airline_key = f.airline_key
    GROUP BY a.airline
)
