-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT date_key,
    CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month, CAST(day(d) AS BIGINT) AS day,
    CAST(isodow(d) - 1 AS BIGINT) AS day_of_week, dayname(d) AS day_name, CAST(quarter(d) AS BIGINT) AS quarter
FROM (SELECT DISTINCT fl_date AS date_key, strptime(CAST(fl_date AS VARCHAR), '%Y%m%d')::DATE AS d
      FROM wide WHERE fl_date IS NOT NULL)
