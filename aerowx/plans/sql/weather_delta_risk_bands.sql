-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched
SELECT fl_date, airline_code, fl_number, origin, dest, crs_dep_time,
    CASE WHEN abs(temp_2m_c_diff) < 15 THEN 'safe' WHEN abs(temp_2m_c_diff) BETWEEN 15 AND 25 THEN 'caution' WHEN abs(temp_2m_c_diff) > 25 THEN 'danger' END AS temp_2m_c_diff_band,
    CASE WHEN abs(surface_pressure_hpa_diff) < 10 THEN 'safe' WHEN abs(surface_pressure_hpa_diff) BETWEEN 10 AND 20 THEN 'caution' WHEN abs(surface_pressure_hpa_diff) > 20 THEN 'danger' END AS surface_pressure_hpa_diff_band,
    CASE WHEN abs(wind_speed_10m_kmh_diff) < 30 THEN 'safe' WHEN abs(wind_speed_10m_kmh_diff) BETWEEN 30 AND 50 THEN 'caution' WHEN abs(wind_speed_10m_kmh_diff) > 50 THEN 'danger' END AS wind_speed_10m_kmh_diff_band,
    CASE WHEN abs(wind_speed_100m_kmh_diff) < 35 THEN 'safe' WHEN abs(wind_speed_100m_kmh_diff) BETWEEN 35 AND 55 THEN 'caution' WHEN abs(wind_speed_100m_kmh_diff) > 55 THEN 'danger' END AS wind_speed_100m_kmh_diff_band,
    CASE WHEN abs(dest_cloud_cover_diff) < 50 THEN 'safe' WHEN abs(dest_cloud_cover_diff) BETWEEN 50 AND 80 THEN 'caution' WHEN abs(dest_cloud_cover_diff) > 80 THEN 'danger' END AS dest_cloud_cover_diff_band
FROM wide
