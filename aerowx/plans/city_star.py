"""The city star: four dimensions and one fact built from the enriched flights.

Dimensions are aggregations over the enriched table (partial aggregation
first, so a code holding a third of the rows is combined map-side).  The fact
keeps weather inline and swaps label text for dimension keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions.names import normalize_name

# Label text and helper columns of the enriched table that the fact leaves out.
FACT_DROPPED = [
    "airline", "airline_code", "origin", "origin_city", "dest", "dest_city",
    "crs_dep_time_rounded", "crs_arr_time_rounded", "origin_time", "dest_time",
]

FACT_RENAMES = {
    "fl_date": "date_key",
    "airline_encode": "airline_key",
    "origin_cities_encode": "origin_city_key",
    "dest_cities_encode": "dest_city_key",
}


def dim_airline(wide: DataFrame) -> DataFrame:
    """One row per airline name code: key, name and the smallest carrier code seen with it."""
    return (wide.where(F.col("airline_encode").isNotNull())
            .groupBy("airline_encode")
            .agg(F.min("airline").alias("airline"), F.min("airline_code").alias("airline_code"))
            .select(F.col("airline_encode").alias("airline_key"), "airline", "airline_code"))


def _dim_city(wide: DataFrame, side: str) -> DataFrame:
    code, city, airport = f"{side}_cities_encode", f"{side}_city", side
    return (wide.where(F.col(code).isNotNull())
            .groupBy(code)
            .agg(F.min(city).alias(city), F.min(airport).alias(airport))
            .select(F.col(code).alias(f"{side}_city_key"), city, airport))


def dim_origin_city(wide: DataFrame) -> DataFrame:
    """One row per origin city code, with the city and its smallest airport code."""
    return _dim_city(wide, "origin")


def dim_dest_city(wide: DataFrame) -> DataFrame:
    """One row per destination city code, with the city and its smallest airport code."""
    return _dim_city(wide, "dest")


def dim_date(wide: DataFrame) -> DataFrame:
    """Observed flight dates; weekday 0 is Monday, day names in English."""
    keys = wide.where(F.col("fl_date").isNotNull()).select("fl_date").distinct()
    d = F.to_date(F.col("fl_date").cast("string"), "yyyyMMdd")
    return keys.select(
        F.col("fl_date").alias("date_key"),
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        F.weekday(d).cast("long").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.quarter(d).cast("long").alias("quarter"),
    )


def fact_flights(wide: DataFrame) -> DataFrame:
    """All enriched columns but label text, buckets and observation times; four keys renamed.

    Column names are the warehouse names (already normalised by the weather
    parse), which :func:`normalize_name` leaves as they are.
    """
    out = wide.drop(*FACT_DROPPED).withColumnsRenamed(FACT_RENAMES)
    return out.toDF(*[normalize_name(c) for c in out.columns])


def city_star(wide: DataFrame) -> dict[str, DataFrame]:
    """The five tables of the city star, dimensions first."""
    return {
        "dim_airline": dim_airline(wide),
        "dim_origin_city": dim_origin_city(wide),
        "dim_dest_city": dim_dest_city(wide),
        "dim_date": dim_date(wide),
        "fact_flights": fact_flights(wide),
    }
