-- include: _clean_chain, _etl_standardize, _weather_feed, _enriched
SELECT fl_date, airline_code, fl_number, origin, dest, crs_dep_time, crs_dep_time_rounded, crs_arr_time, crs_arr_time_rounded, dep_delay, arr_delay, origin_cities_encode, dest_cities_encode, origin_time, origin_temperature_2m_c, dest_time, dest_temperature_2m_c, dest_cloud_cover_percent, dest_cloud_cover_low_percent, temp_2m_c_diff, surface_pressure_hpa_diff, wind_speed_10m_kmh_diff, wind_speed_100m_kmh_diff, dest_cloud_cover_diff FROM wide
