-- include: _clean_chain, _elt_standardize, _gold
SELECT date_key, d AS date_value, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
    CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS day_of_week
FROM (SELECT DISTINCT fl_date AS date_key, strptime(CAST(fl_date AS VARCHAR), '%Y%m%d')::DATE AS d
      FROM gold WHERE fl_date IS NOT NULL)
