SELECT CAST(s.pos AS INTEGER) AS position, c.city, s.location_id
FROM (SELECT location_id, row_number() OVER (ORDER BY location_id) - 1 AS pos
      FROM (SELECT DISTINCT location_id FROM weather_hourly WHERE location_id IS NOT NULL)) s
JOIN (SELECT * FROM (VALUES (0, 'Port Aldren, NW'), (1, 'Kestrel Bay, SE'), (2, 'Dunmore/Vale, CR'),
      (3, 'Highcrest, MT'), (4, 'Corvan Harbor, EA'), (5, 'Ashby Falls, NC'), (6, 'Tollridge, TX'),
      (7, 'Marisol Beach, CA'), (8, 'Brenholt, DC'), (9, 'Sunmesa, AZ')) AS t(pos, city)) c ON c.pos = s.pos
