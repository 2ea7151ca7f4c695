"""Declared schemas of the source tables and a Parquet reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FLIGHTS_DDL = (
    "fl_date date, airline string, airline_dot string, airline_code string, "
    "dot_code bigint, fl_number bigint, origin string, origin_city string, "
    "dest string, dest_city string, crs_dep_time bigint, dep_time double, "
    "dep_delay double, taxi_out double, wheels_off double, wheels_on double, "
    "taxi_in double, crs_arr_time bigint, arr_time double, arr_delay double, "
    "cancelled double, cancellation_code string, diverted double, "
    "crs_elapsed_time double, elapsed_time double, air_time double, "
    "distance double, delay_due_carrier double, delay_due_weather double, "
    "delay_due_nas double, delay_due_security double, delay_due_late_aircraft double"
)

WEATHER_HOURLY_DDL = (
    "location_id bigint, time timestamp_ntz, temperature_2m double, "
    "precipitation double, rain double, snowfall double, weather_code bigint, "
    "surface_pressure double, cloud_cover bigint, cloud_cover_low bigint, "
    "wind_speed_10m double, wind_speed_100m double, wind_direction_10m bigint, "
    "wind_direction_100m bigint, wind_gusts_10m double"
)

WEATHER_SITES_DDL = (
    "location_id bigint, latitude double, longitude double, elevation double, "
    "utc_offset_seconds bigint, timezone string, timezone_abbreviation string"
)

FEED_LINES_DDL = "line_no bigint, line string"

SOURCE_DDL = {
    "flights_raw": FLIGHTS_DDL,
    "weather_hourly": WEATHER_HOURLY_DDL,
    "weather_sites": WEATHER_SITES_DDL,
    "weather_feed_lines": FEED_LINES_DDL,
}


def schema_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of a flat ``name type, ...`` declaration, without a session."""
    return [part.strip().split()[0] for part in ddl.split(",")]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet``.

    Source tables are read with their declared schema so a drifted file fails
    loudly instead of changing types downstream; other tables are read as
    stored.
    """
    reader = spark.read
    if name in SOURCE_DDL:
        reader = reader.schema(schema_of(SOURCE_DDL[name]))
    return reader.parquet(table_path(folder, name))


def flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights_raw")


def weather_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_hourly")


def weather_sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_sites")


def weather_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_feed_lines")
