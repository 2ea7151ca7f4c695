"""Domain constants: city list, column groups and the expected enriched-table schema."""

from __future__ import annotations

# The ten cities of the warehouse, in code order: position n is city code n
# in the scripted load and pairs with the n-th weather site in the layered load.
CITY_LIST = [
    "Port Aldren, NW",
    "Kestrel Bay, SE",
    "Dunmore/Vale, CR",
    "Highcrest, MT",
    "Corvan Harbor, EA",
    "Ashby Falls, NC",
    "Tollridge, TX",
    "Marisol Beach, CA",
    "Brenholt, DC",
    "Sunmesa, AZ",
]

# Measured times of a flight; NULL on a cancelled flight, partly NULL on a diverted one.
ACTUALS = [
    "dep_time", "dep_delay", "taxi_out", "wheels_off", "wheels_on",
    "taxi_in", "arr_time", "arr_delay", "air_time", "elapsed_time",
]

# The first six actuals, present when a cancelled flight had already left the gate.
DEPARTURE_ACTUALS = ACTUALS[:6]

DELAY_CAUSES = [
    "delay_due_carrier", "delay_due_weather", "delay_due_nas",
    "delay_due_security", "delay_due_late_aircraft",
]

FLIGHT_TEXT_COLUMNS = [
    "airline", "airline_dot", "airline_code", "origin", "origin_city",
    "dest", "dest_city", "cancellation_code",
]

FLIGHT_NUMERIC_COLUMNS = [
    "dot_code", "fl_number", "crs_dep_time", "dep_time", "dep_delay", "taxi_out",
    "wheels_off", "wheels_on", "taxi_in", "crs_arr_time", "arr_time", "arr_delay",
    "cancelled", "diverted", "crs_elapsed_time", "elapsed_time", "air_time",
    "distance", *DELAY_CAUSES,
]

# Columns dropped by cleaning: a name+code duplicate and a code only set on cancellations.
DROPPED_IN_CLEANING = ["airline_dot", "cancellation_code"]

# Label-encoded columns and their code columns in the scripted load.
ETL_LABEL_CODES = {
    "airline": "airline_encode",
    "airline_code": "airline_code_encode",
    "origin": "origin_encode",
    "dest": "dest_encode",
}

# Hourly weather measures, plain names, in source order.
WEATHER_MEASURES = [
    "temperature_2m", "precipitation", "rain", "snowfall", "weather_code",
    "surface_pressure", "cloud_cover", "cloud_cover_low", "wind_speed_10m",
    "wind_speed_100m", "wind_direction_10m", "wind_direction_100m", "wind_gusts_10m",
]

# Five weather differences: (output, minuend, subtrahend) over warehouse names.
ETL_DIFFERENCES = [
    ("temp_2m_c_diff", "dest_temperature_2m_c", "origin_temperature_2m_c"),
    ("surface_pressure_hpa_diff", "dest_surface_pressure_hpa", "origin_surface_pressure_hpa"),
    ("wind_speed_10m_kmh_diff", "dest_wind_speed_10m_kmh", "origin_wind_speed_10m_kmh"),
    ("wind_speed_100m_kmh_diff", "dest_wind_speed_100m_kmh", "origin_wind_speed_100m_kmh"),
    ("dest_cloud_cover_diff", "dest_cloud_cover_percent", "dest_cloud_cover_low_percent"),
]

ELT_DIFFERENCES = [
    ("temp_2m_diff", "dest_temperature_2m", "origin_temperature_2m"),
    ("surface_pressure_diff", "dest_surface_pressure", "origin_surface_pressure"),
    ("wind_speed_10m_diff", "dest_wind_speed_10m", "origin_wind_speed_10m"),
    ("wind_speed_100m_diff", "dest_wind_speed_100m", "origin_wind_speed_100m"),
    ("dest_cloud_cover_diff", "dest_cloud_cover", "dest_cloud_cover_low"),
]

# Columns returned by the enrichment queries (the stored table carries 71).
ENRICHED_VIEW = [
    "fl_date", "airline_code", "fl_number", "origin", "dest", "crs_dep_time",
    "crs_dep_time_rounded", "crs_arr_time", "crs_arr_time_rounded", "dep_delay",
    "arr_delay", "origin_cities_encode", "dest_cities_encode", "origin_time",
    "origin_temperature_2m_c", "dest_time", "dest_temperature_2m_c",
    "dest_cloud_cover_percent", "dest_cloud_cover_low_percent", "temp_2m_c_diff",
    "surface_pressure_hpa_diff", "wind_speed_10m_kmh_diff", "wind_speed_100m_kmh_diff",
    "dest_cloud_cover_diff",
]

GOLD_VIEW = [
    "fl_date", "airline_code", "fl_number", "origin", "dest", "crs_dep_time",
    "crs_dep_time_rounded", "crs_arr_time", "crs_arr_time_rounded", "dep_delay",
    "arr_delay", "origin_cities_encode", "dest_cities_encode", "origin_time",
    "origin_temperature_2m", "dest_time", "dest_temperature_2m", "dest_cloud_cover",
    "dest_cloud_cover_low", "temp_2m_diff", "surface_pressure_diff",
    "wind_speed_10m_diff", "wind_speed_100m_diff", "dest_cloud_cover_diff",
]

CITY_FACT_VIEW = [
    "date_key", "dot_code", "fl_number", "crs_dep_time", "crs_arr_time", "dep_delay",
    "arr_delay", "cancelled", "airline_key", "airline_code_encode", "origin_encode",
    "dest_encode", "origin_city_key", "dest_city_key", "origin_temperature_2m_c",
    "dest_temperature_2m_c", "temp_2m_c_diff", "surface_pressure_hpa_diff",
    "wind_speed_10m_kmh_diff", "wind_speed_100m_kmh_diff", "dest_cloud_cover_diff",
]
