-- include: _clean_chain
SELECT * FROM top_flights
