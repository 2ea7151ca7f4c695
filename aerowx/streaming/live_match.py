"""Departure weather for flights while both arrive as streams, in whichever order.

A streaming outer join would have to drop late rows to bound its state.  Here
each micro-batch of either stream is landed by month, and then only the months
that it touched are joined anew.  A late row costs the work of its own month; no
row is ever too late, and nothing is held in memory between batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from aerowx.functions.scalar import int_div
from aerowx.plans.schema import CITY_LIST
from aerowx.sources.tables import FLIGHTS_DDL, WEATHER_HOURLY_DDL, schema_of

FLIGHT_FIELDS = ["fl_date", "airline_code", "fl_number", "origin", "dest", "crs_dep_time", "dep_delay", "cancelled"]
WEATHER_FIELDS = ["temperature_2m", "precipitation", "snowfall", "wind_speed_10m", "weather_code"]


def arrivals(flights: DataFrame, weather: DataFrame, cities: Sequence[str] = CITY_LIST) -> DataFrame:
    """Both streams as one: ``kind``, ``month``, and the row as ``flight`` or ``weather``.

    Flights between listed cities carry the hour and the site (the position of
    their origin in the list) whose weather they need.
    """
    listed = F.array(*[F.lit(c) for c in cities])
    hour = F.when(F.col("crs_dep_time").between(0, 2399), int_div("crs_dep_time", 100).cast("int"))
    due = F.col("fl_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour)
    site = (F.array_position(listed, F.col("origin_city")) - 1).cast("long")
    chosen = flights.where(F.array_contains(listed, F.col("origin_city")) & F.array_contains(listed, F.col("dest_city")))
    flight = F.struct(*FLIGHT_FIELDS, site.alias("site"), due.alias("due"))
    seen = F.struct("location_id", "time", *WEATHER_FIELDS)
    return (chosen.select(F.lit("flight").alias("kind"), F.trunc("fl_date", "month").alias("month"), flight.alias("flight"))
            .unionByName(weather.select(F.lit("weather").alias("kind"), F.trunc("time", "month").alias("month"), seen.alias("weather")),
                         allowMissingColumns=True))


def with_weather(landed: DataFrame) -> DataFrame:
    """Each landed flight with every weather row of its site and hour, or with none; ``month`` is kept."""
    flights = landed.where("kind = 'flight'").select("month", "flight.*")
    weather = landed.where("kind = 'weather'").select("weather.*").withColumnRenamed("time", "weather_time")
    same = (F.col("site") == F.col("location_id")) & (F.col("due") == F.col("weather_time"))
    return flights.join(weather, same, "left").select("month", *FLIGHT_FIELDS, "weather_time", *WEATHER_FIELDS)


def _on(months: Sequence) -> Column:
    known = F.coalesce(F.col("month").isin([m for m in months if m is not None]), F.lit(False))
    return known | F.col("month").isNull() if None in months else known


def run_live_match(flights: DataFrame, weather: DataFrame, path: str) -> None:
    """Brings the table under ``path`` up to date with all files present in both streams, then stops.

    One checkpoint keeps the progress of both streams.  A batch run again after
    a failure overwrites what it landed before, under its own number, and joins
    the same months again, so rows are neither lost nor repeated.
    """
    stream = arrivals(flights, weather)
    stored = StructType(stream.schema.fields).add("batch", "long")

    def merge(rows: DataFrame, number: int) -> None:
        spark = rows.sparkSession
        # Rebalanced, so that a month is written to few files however many tasks hold rows of it.
        (rows.withColumn("batch", F.lit(number).cast("long")).hint("rebalance", "kind", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", "kind", "month").parquet(f"{path}/landed"))
        landed = spark.read.schema(stored).parquet(f"{path}/landed")
        # One value for each calendar month of the batch.
        months = [r.month for r in landed.where(F.col("batch") == number).select("month").distinct().collect()]
        (with_weather(landed.where(_on(months))).hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(f"{path}/matched"))

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{path}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_live_match(spark: SparkSession, path: str) -> DataFrame:
    types = {f.name: f.dataType for ddl in (FLIGHTS_DDL, WEATHER_HOURLY_DDL) for f in schema_of(ddl)} | {"weather_time": TimestampNTZType()}
    names = [*FLIGHT_FIELDS, "weather_time", *WEATHER_FIELDS]
    return spark.read.schema(StructType([StructField(c, types[c]) for c in names])).parquet(f"{path}/matched").select(*names)
