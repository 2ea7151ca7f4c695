-- include: _clean_chain, _elt_standardize, _gold
SELECT CAST(row_number() OVER (ORDER BY airline_code) AS BIGINT) AS airline_key, airline_code,
    m.airline AS airline, m.airlines_encode AS airlines_encode, m.airline_code_encode AS airline_code_encode
FROM (SELECT airline_code, min({'missing': airline IS NULL, 'airline': airline, 'airlines_encode': airlines_encode,
                                'airline_code_encode': airline_code_encode}) AS m
      FROM gold WHERE airline_code IS NOT NULL GROUP BY airline_code)
