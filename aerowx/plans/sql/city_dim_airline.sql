-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT * FROM dim_airline
