-- include: _clean_chain, _elt_standardize, _gold
SELECT fl_date, airline_code, fl_number, origin, dest, crs_dep_time, crs_dep_time_rounded, crs_arr_time,
    crs_arr_time_rounded, dep_delay, arr_delay, origin_cities_encode, dest_cities_encode, origin_time,
    origin_temperature_2m, dest_time, dest_temperature_2m, dest_cloud_cover, dest_cloud_cover_low, temp_2m_diff,
    surface_pressure_diff, wind_speed_10m_diff, wind_speed_100m_diff, dest_cloud_cover_diff
FROM gold
