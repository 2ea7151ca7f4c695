-- include: _clean_chain, _etl_standardize
SELECT 'airline' AS column_name, airline AS label, min(airline_encode) AS code FROM std_etl WHERE airline IS NOT NULL GROUP BY airline
UNION ALL
SELECT 'airline_code' AS column_name, airline_code AS label, min(airline_code_encode) AS code FROM std_etl WHERE airline_code IS NOT NULL GROUP BY airline_code
UNION ALL
SELECT 'origin' AS column_name, origin AS label, min(origin_encode) AS code FROM std_etl WHERE origin IS NOT NULL GROUP BY origin
UNION ALL
SELECT 'dest' AS column_name, dest AS label, min(dest_encode) AS code FROM std_etl WHERE dest IS NOT NULL GROUP BY dest
