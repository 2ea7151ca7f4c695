SELECT * FROM flights_raw
