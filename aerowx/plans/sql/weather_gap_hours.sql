SELECT location_id, min(time) AS first_hour, max(time) AS last_hour,
    CAST(date_diff('hour', min(time), max(time)) + 1 AS BIGINT) AS hours_expected,
    CAST(count(DISTINCT time) AS BIGINT) AS hours_present,
    CAST(date_diff('hour', min(time), max(time)) + 1 - count(DISTINCT time) AS BIGINT) AS hours_missing
FROM weather_hourly
GROUP BY location_id
