-- include: _clean_chain, _elt_standardize, _gold
SELECT CAST(t AS INTEGER) AS time_key, CAST(t // 100 AS INTEGER) AS hour, CAST(t % 100 AS INTEGER) AS minute
FROM (SELECT crs_dep_time_rounded AS t FROM gold UNION SELECT crs_arr_time_rounded FROM gold)
WHERE t IS NOT NULL
