SELECT origin_city, fl_date, CAST(count(*) AS BIGINT) AS flights,
    CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS cancelled,
    avg(dep_delay) FILTER (WHERE cancelled = 0) AS avg_dep_delay
FROM flights_raw
WHERE origin_city IN ('Port Aldren, NW', 'Kestrel Bay, SE', 'Dunmore/Vale, CR', 'Highcrest, MT', 'Corvan Harbor, EA', 'Ashby Falls, NC', 'Tollridge, TX', 'Marisol Beach, CA', 'Brenholt, DC', 'Sunmesa, AZ') AND dest_city IN ('Port Aldren, NW', 'Kestrel Bay, SE', 'Dunmore/Vale, CR', 'Highcrest, MT', 'Corvan Harbor, EA', 'Ashby Falls, NC', 'Tollridge, TX', 'Marisol Beach, CA', 'Brenholt, DC', 'Sunmesa, AZ')
GROUP BY origin_city, fl_date
