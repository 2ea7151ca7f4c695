-- include: _clean_chain, _elt_standardize, _gold
SELECT airline_code, list_sort(list(DISTINCT airline)) AS names
FROM gold WHERE airline_code IS NOT NULL AND airline IS NOT NULL
GROUP BY airline_code HAVING count(DISTINCT airline) > 1
