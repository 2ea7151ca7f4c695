-- include: _clean_chain, _elt_standardize, _gold
SELECT CAST(row_number() OVER (ORDER BY airport_code) AS BIGINT) AS airport_key, airport_code,
    m.city_name AS city_name, m.city_location_id AS city_location_id
FROM (SELECT airport_code, min({'missing': city_name IS NULL, 'city_name': city_name, 'city_location_id': city_location_id}) AS m
      FROM (SELECT DISTINCT origin AS airport_code, origin_city AS city_name, origin_cities_encode AS city_location_id FROM gold
            UNION SELECT DISTINCT dest, dest_city, dest_cities_encode FROM gold)
      WHERE airport_code IS NOT NULL GROUP BY airport_code)
