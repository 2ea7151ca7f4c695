-- include: _clean_chain
SELECT 'dep_delay' AS column_name, CAST(g.point AS INTEGER) AS point, g.x,
    sum(exp(-(((g.x - v.dep_delay) / s.h) * ((g.x - v.dep_delay) / s.h)) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM (SELECT count(dep_delay) AS n, stddev_samp(dep_delay) * pow(count(dep_delay), -0.2) AS h, min(dep_delay) AS lo, max(dep_delay) AS hi
      FROM clean_flights) s
JOIN (SELECT range AS point FROM range(200)) p ON true
CROSS JOIN LATERAL (SELECT p.point, s.lo + p.point * (s.hi - s.lo) / 199 AS x) g
JOIN clean_flights v ON v.dep_delay IS NOT NULL
WHERE s.n >= 2 AND s.h > 0
GROUP BY g.point, g.x, s.n, s.h
UNION ALL
SELECT 'arr_delay' AS column_name, CAST(g.point AS INTEGER) AS point, g.x,
    sum(exp(-(((g.x - v.arr_delay) / s.h) * ((g.x - v.arr_delay) / s.h)) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM (SELECT count(arr_delay) AS n, stddev_samp(arr_delay) * pow(count(arr_delay), -0.2) AS h, min(arr_delay) AS lo, max(arr_delay) AS hi
      FROM clean_flights) s
JOIN (SELECT range AS point FROM range(200)) p ON true
CROSS JOIN LATERAL (SELECT p.point, s.lo + p.point * (s.hi - s.lo) / 199 AS x) g
JOIN clean_flights v ON v.arr_delay IS NOT NULL
WHERE s.n >= 2 AND s.h > 0
GROUP BY g.point, g.x, s.n, s.h
