-- include: _weather_feed
SELECT * FROM weather_feed
