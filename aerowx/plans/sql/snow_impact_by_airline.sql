-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT airline, CAST(n AS BIGINT) AS jumlah_penerbangan_salju,
    CASE WHEN cd > 0 THEN CAST(sign(sd) * ((200 * abs(sd) + (cd)) // (2 * (cd))) AS DOUBLE) / 100 END AS rata_rata_delay_menit,
    CASE WHEN ct > 0 THEN CAST(sign(st) * ((200 * abs(st) + (ct)) // (2 * (ct))) AS DOUBLE) / 100 END AS rata_rata_waktu_taxi_menit,
    CAST(sc AS BIGINT) AS jumlah_batal,
    CAST(sign(100 * sc) * ((200 * abs(100 * sc) + (n)) // (2 * (n))) AS DOUBLE) / 100 AS persentase_pembatalan
FROM (
    SELECT a.airline, count(*) AS n, sum(f.dep_delay) AS sd, count(f.dep_delay) AS cd,
        sum(f.taxi_out) AS st, count(f.taxi_out) AS ct, sum(f.cancelled) AS sc
    FROM fact f JOIN dim_airline a ON a.airline_key = f.airline_key
    WHERE f.origin_snowfall_cm > 0
    GROUP BY a.airline HAVING count(*) > 50
)
ORDER BY rata_rata_delay_menit DESC NULLS FIRST, airline
