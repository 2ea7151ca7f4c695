-- include: _clean_chain
SELECT * FROM clean_flights
