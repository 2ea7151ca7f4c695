-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT kondisi_hujan, CAST(n AS BIGINT) AS total_penerbangan,
    CASE WHEN cd > 0 THEN CAST(sign(sd) * ((200 * abs(sd) + (cd)) // (2 * (cd))) AS DOUBLE) / 100 END AS rata_rata_total_delay,
    CASE WHEN cw > 0 THEN CAST(sign(sw) * ((200 * abs(sw) + (cw)) // (2 * (cw))) AS DOUBLE) / 100 END AS rata_rata_delay_karena_cuaca,
    CASE WHEN ct > 0 THEN CAST(sign(st) * ((200 * abs(st) + (ct)) // (2 * (ct))) AS DOUBLE) / 100 END AS rata_rata_waktu_taxi,
    CASE WHEN cc > 0 THEN CAST(sign(100 * sc) * ((200 * abs(100 * sc) + (cc)) // (2 * (cc))) AS DOUBLE) / 100 END AS persentase_pembatalan
FROM (
    SELECT kondisi_hujan, count(*) AS n, sum(dep_delay) AS sd, count(dep_delay) AS cd,
        sum(delay_due_weather) AS sw, count(delay_due_weather) AS cw,
        sum(taxi_out) AS st, count(taxi_out) AS ct, sum(cancelled) AS sc, count(cancelled) AS cc
    FROM (SELECT *,
            CASE WHEN origin_precipitation_mm = 0 THEN '1. Cerah/Berawan (0 mm)'
                 WHEN origin_precipitation_mm BETWEEN 0.1 AND 5 THEN '2. Hujan Ringan (0.1 - 5 mm)'
                 WHEN origin_precipitation_mm > 5 THEN '3. Hujan Lebat (> 5 mm)' END AS kondisi_hujan
          FROM fact)
    GROUP BY kondisi_hujan
)
ORDER BY kondisi_hujan NULLS LAST
