-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT kondisi_langit_tujuan, avg(arr_delay) AS rata_rata_delay_kedatangan
FROM (SELECT arr_delay,
        CASE WHEN dest_cloud_cover_percent < 25 THEN 'Langit Bersih (0-25%)'
             WHEN dest_cloud_cover_percent BETWEEN 25 AND 75 THEN 'Berawan Sebagian (25-75%)'
             WHEN dest_cloud_cover_percent > 75 THEN 'Mendung Total (>75%)' END AS kondisi_langit_tujuan
      FROM fact)
GROUP BY kondisi_langit_tujuan
ORDER BY rata_rata_delay_kedatangan DESC NULLS FIRST, kondisi_langit_tujuan NULLS LAST
