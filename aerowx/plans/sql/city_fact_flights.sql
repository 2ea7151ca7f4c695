-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched, _city_star
SELECT date_key, dot_code, fl_number, crs_dep_time, crs_arr_time, dep_delay, arr_delay, cancelled,
    airline_key, airline_code_encode, origin_encode, dest_encode, origin_city_key, dest_city_key,
    origin_temperature_2m_c, dest_temperature_2m_c, temp_2m_c_diff, surface_pressure_hpa_diff,
    wind_speed_10m_kmh_diff, wind_speed_100m_kmh_diff, dest_cloud_cover_diff
FROM fact
