"""The layered load: stage, standardize and merge as the database-side load does.

Differences from the scripted load: airline codes follow the airline name,
measures are rounded (not truncated) to integers, and a city's code is the
weather site paired with it by position, NULL for a city outside the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerowx.functions.scalar import date_key, hhmm
from aerowx.operators.cleaning import cast_to_long, fill_nulls_where
from aerowx.operators.encoding import encode_combinations, label_encode
from aerowx.operators.joins import DEFAULT_BROADCAST_ROWS, beside_by_day, lookup, time_bucket_join
from aerowx.plans.etl import add_differences, with_hour_buckets
from aerowx.plans.schema import ACTUALS, CITY_LIST, ELT_DIFFERENCES, WEATHER_MEASURES

ELT_LABEL_CODES = {"airline": "airlines_encode", "origin": "origin_encode", "dest": "dest_encode"}

# Columns kept as loaded: identifiers and scheduled clock times.
KEPT_AS_LOADED = ["dot_code", "fl_number", "crs_dep_time", "crs_arr_time"]


def city_site_map(spark: SparkSession, weather: DataFrame, cities: list[str] = CITY_LIST) -> DataFrame:
    """``(position, city, location_id)``: the n-th city pairs with the n-th smallest site id.

    Only the ``len(cities)`` smallest distinct ids can pair, so they are taken
    with a distributed top-k and numbered; the window spans at most that
    many rows.  Surplus cities, if there are fewer sites, are absent.
    """
    ids = (weather.where(F.col("location_id").isNotNull()).select("location_id").distinct()
           .orderBy("location_id").limit(len(cities)))
    numbered = ids.withColumn("position", (F.row_number().over(Window.orderBy("location_id")) - 1)
                              .cast("int"))
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cities)], "position int, city string")
    return (numbered.join(F.broadcast(names), on="position", how="inner")
            .select("position", "city", "location_id"))


def _with_codes(names: DataFrame, sites: DataFrame) -> DataFrame:
    """Adds the label codes and the sites of both cities."""
    out = label_encode(names, ELT_LABEL_CODES)
    # A carrier code takes the smallest name code among the rows carrying it.
    by_code = (out.where(F.col("airline_code").isNotNull())
               .groupBy("airline_code").agg(F.min("airlines_encode").alias("airline_code_encode")))
    out = lookup(out, by_code, "airline_code")
    for side in ("origin", "dest"):
        m = sites.select(F.col("city").alias(f"{side}_city"),
                         F.col("location_id").alias(f"{side}_cities_encode"))
        out = out.join(F.broadcast(m), on=f"{side}_city", how="left")
    return out


def standardize_elt(spark: SparkSession, cleaned: DataFrame, weather: DataFrame,
                    cities: list[str] = CITY_LIST) -> DataFrame:
    """Standardized flights of the layered load; unknown cities keep the row with a NULL code."""
    out = cleaned.withColumn("fl_date", date_key("fl_date"))
    out = fill_nulls_where(out, ACTUALS, F.col("cancelled") == 1, 0)
    doubles = [f.name for f in out.schema.fields
               if f.dataType.simpleString() == "double" and f.name not in KEPT_AS_LOADED]
    out = cast_to_long(out, doubles, rounding="half_away")
    out = encode_combinations(out, [*ELT_LABEL_CODES, "airline_code", "origin_city", "dest_city"],
                              lambda names: _with_codes(names, city_site_map(spark, weather, cities)))
    ordered = [c for c in cleaned.columns] + [
        "airlines_encode", "airline_code_encode", "origin_encode", "dest_encode",
        "origin_cities_encode", "dest_cities_encode"]
    return out.select(*ordered)


def standardize_weather(weather: DataFrame) -> DataFrame:
    """Adds the ``yyyymmdd`` date key and the ``HHMM`` clock key after ``time``; no row changes."""
    return weather.select("location_id", "time", date_key("time").alias("date"),
                          hhmm("time").alias("time_hour_minute"), *WEATHER_MEASURES)


def merge_gold(standardized: DataFrame, weather_std: DataFrame,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, by_day: bool = False) -> DataFrame:
    """Standardized flights with origin and destination weather and five differences.

    Repeated weather keys multiply rows; a NULL city code matches nothing.  With
    ``by_day`` the flights of a day are brought together.
    """
    keys = ["date", "location_id", "time_hour_minute"]
    out, w = beside_by_day(with_hour_buckets(standardized), "fl_date", weather_std.select(*keys, "time", *WEATHER_MEASURES),
                           "date", max_broadcast_rows, always=by_day)
    out = time_bucket_join(out, w, ["fl_date", "origin_cities_encode", "crs_dep_time_rounded"],
                           keys, "origin_", max_rows=None)
    out = time_bucket_join(out, w, ["fl_date", "dest_cities_encode", "crs_arr_time_rounded"],
                           keys, "dest_", max_rows=None)
    out = add_differences(out, ELT_DIFFERENCES)
    return out.withColumn("dest_cloud_cover_diff", F.col("dest_cloud_cover_diff").cast("double"))

