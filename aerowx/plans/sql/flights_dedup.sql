SELECT DISTINCT * FROM flights_raw
