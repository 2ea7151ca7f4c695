"""Structured Streaming jobs over flight and weather files.

Each job reads its source folder as a file stream, keeps a checkpoint in the
shared checkpoint location and runs with ``availableNow``: it processes every
file present, then stops.  Re-running with the same checkpoint resumes where
the last run committed, so a stop never loses or repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.plans import city_star, etl
from aerowx.plans.schema import CITY_FACT_VIEW, CITY_LIST
from aerowx.session import scratch_path
from aerowx.sources import tables
from aerowx.sources.feed import parse_weather_feed
from aerowx.sources.tables import FLIGHTS_DDL, WEATHER_HOURLY_DDL, schema_of
from aerowx.streaming.live_match import read_live_match, run_live_match
from aerowx.streaming.upsert import upsert_batch

WEATHER_KEYS = ["location_id", "time"]


def file_stream(spark: SparkSession, folder: str, name: str, ddl: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Streams table ``name`` in ``folder``: each ``<name>*.parquet`` is a file or a folder of files."""
    reader = spark.readStream.schema(schema_of(ddl))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def run_weather_upsert(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Upserts streamed hourly weather into a table keyed by (location_id, time), by month partition."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.withColumn("obs_month", F.trunc("time", "month")), table_path, WEATHER_KEYS, "obs_month")

    q = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def weather_stream_upsert(spark: SparkSession, folder: str, output: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    base = output or scratch_path(spark, "weather-upsert")
    run_weather_upsert(file_stream(spark, folder, "weather_hourly", WEATHER_HOURLY_DDL),
                       f"{base}/weather_hourly", checkpoint or f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/weather_hourly").select(
        *schema_of(WEATHER_HOURLY_DDL).fieldNames())


def daily_city_aggregates(stream: DataFrame, cities: list[str] = CITY_LIST) -> DataFrame:
    """Running per-(origin_city, fl_date) sums and counts, kept exact in streaming state.

    No watermark: a late row updates its own day whenever it arrives.  The
    state holds one row per city and day, a bound set by the city list.
    """
    listed = F.array(*[F.lit(c) for c in cities])
    rows = stream.where(F.array_contains(listed, F.col("origin_city"))
                        & F.array_contains(listed, F.col("dest_city")))
    flown = F.col("cancelled") == 0
    return rows.groupBy("origin_city", "fl_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("cancelled") == 1, 1)).alias("cancelled"),
        F.sum(F.when(flown, F.col("dep_delay"))).alias("dep_delay_sum"),
        F.count(F.when(flown, F.col("dep_delay"))).alias("dep_delay_n"))


def run_daily_city_delays(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.withColumn("month", F.trunc("fl_date", "month")), table_path, ["origin_city", "fl_date"], "month")

    q = (daily_city_aggregates(stream).writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_daily_city_delays(spark: SparkSession, table_path: str) -> DataFrame:
    t = spark.read.parquet(table_path)
    return t.select(
        "origin_city", F.col("fl_date").cast("date").alias("fl_date"),
        F.col("flights").cast("long").alias("flights"), F.col("cancelled").cast("long").alias("cancelled"),
        F.when(F.col("dep_delay_n") > 0, F.col("dep_delay_sum") / F.col("dep_delay_n")).alias("avg_dep_delay"))


def streaming_daily_city_delays(spark: SparkSession, folder: str, output: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    base = output or scratch_path(spark, "daily-city")
    run_daily_city_delays(file_stream(spark, folder, "flights_raw", FLIGHTS_DDL),
                          f"{base}/daily_city_delays", checkpoint or f"{base}/_checkpoint")
    return read_daily_city_delays(spark, f"{base}/daily_city_delays")


def land_flight_stream(stream: DataFrame, landing: str, checkpoint: str) -> None:
    """Appends streamed flight rows to a landing table exactly once (file sink with a commit log)."""
    q = (stream.writeStream.format("parquet").option("path", landing)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def city_fact_from_landing(spark: SparkSession, landing: str, feed_lines: DataFrame) -> dict[str, DataFrame]:
    """The city star over every landed flight row.

    Top-ten lists, label codes and dimension keys depend on the complete
    input, so after the stream has landed its rows the star is rebuilt from
    the landing table; dimensions and fact then agree with each other.
    """
    landed = spark.read.schema(schema_of(FLIGHTS_DDL)).parquet(landing)
    std = etl.standardize_etl(etl.clean(etl.top_city_filter(landed)))
    return city_star.city_star(etl.enrich(std, parse_weather_feed(feed_lines)))


def flights_stream_city_fact(spark: SparkSession, folder: str, output: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    base = output or scratch_path(spark, "stream-city-fact")
    land_flight_stream(file_stream(spark, folder, "flights_raw", FLIGHTS_DDL),
                       f"{base}/landing", checkpoint or f"{base}/_checkpoint")
    star = city_fact_from_landing(spark, f"{base}/landing", tables.weather_feed_lines(spark, folder))
    for name, df in star.items():
        df.write.mode("overwrite").parquet(f"{base}/city_star/{name}")
    return spark.read.parquet(f"{base}/city_star/fact_flights").select(*CITY_FACT_VIEW)


def live_flight_weather_match(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Flights with the weather of their departure hour, both read as streams."""
    output = output or scratch_path(spark, "live-match")
    run_live_match(file_stream(spark, folder, "flights_raw", FLIGHTS_DDL),
                   file_stream(spark, folder, "weather_hourly", WEATHER_HOURLY_DDL), output)
    return read_live_match(spark, output)
