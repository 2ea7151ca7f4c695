"""Profiling jobs over the flights and the hourly weather: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.operators import profiling as prof
from aerowx.operators.daily_profile import DailyProfiles
from aerowx.operators.duplicates import distinct_rows, duplicate_counts
from aerowx.operators.quality import key_duplicates
from aerowx.operators.ranks import exact_quantiles
from aerowx.operators.series import complete_hours
from aerowx.plans.etl_jobs import clean_flights, standardized_flights_etl, top_city_flights
from aerowx.plans.schema import (
    ACTUALS,
    DELAY_CAUSES,
    DEPARTURE_ACTUALS,
    ETL_LABEL_CODES,
    FLIGHT_NUMERIC_COLUMNS,
    FLIGHT_TEXT_COLUMNS,
    WEATHER_MEASURES,
)
from aerowx.operators.cleaning import all_present, any_null, fill_nulls
from aerowx.session import scratch_path
from aerowx.sources import tables

DELAY_COLUMNS = ["dep_delay", "arr_delay", "taxi_out", "taxi_in"]
DELAY_PROBABILITIES = [0.25, 0.5, 0.75, 0.9, 0.99]


def flights_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    f = tables.flights(spark, folder)
    return prof.null_profile(f, f.columns)


def flights_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prof.distinct_profile(tables.flights(spark, folder), FLIGHT_TEXT_COLUMNS)


def flights_categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prof.categorical_summary(tables.flights(spark, folder), FLIGHT_TEXT_COLUMNS)


def flights_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prof.numeric_summary(tables.flights(spark, folder), FLIGHT_NUMERIC_COLUMNS)


def delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return prof.quantiles(tables.flights(spark, folder), DELAY_COLUMNS, DELAY_PROBABILITIES)


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quantiles (rank error 1e-4, well inside 1%) of both delays."""
    return prof.approx_quantiles(tables.flights(spark, folder), ["dep_delay", "arr_delay"],
                                 [0.5, 0.9, 0.99])


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ distinct counts of the text columns and of airport pairs."""
    f = tables.flights(spark, folder)
    exprs = {c: F.col(c) for c in FLIGHT_TEXT_COLUMNS}
    exprs["route"] = F.when(F.col("origin").isNotNull() & F.col("dest").isNotNull(),
                            F.concat_ws("\u0000", "origin", "dest"))
    return prof.approx_distinct(f, exprs, rsd=0.01)


def iqr_outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    c = clean_flights(spark, folder)
    cols = [x for x in FLIGHT_NUMERIC_COLUMNS if x in c.columns]
    return prof.iqr_outliers(c, cols)


def delays_capped_iqr(spark: SparkSession, folder: str) -> DataFrame:
    return prof.clamp_to_fences(clean_flights(spark, folder), ["dep_delay", "arr_delay"])


def boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    return prof.boxplot(clean_flights(spark, folder), ["dep_delay", "arr_delay"])


def weather_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return prof.histogram(tables.weather_hourly(spark, folder), WEATHER_MEASURES, bins=30)


def delay_kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    return prof.kernel_density(clean_flights(spark, folder), ["dep_delay", "arr_delay"], points=200)


def label_encoding_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each label's smallest code, for the four label-encoded columns."""
    std = standardized_flights_etl(spark, folder)
    parts = None
    for label, code in ETL_LABEL_CODES.items():
        p = (std.where(F.col(label).isNotNull()).groupBy(label).agg(F.min(code).alias("code"))
             .select(F.lit(label).alias("column_name"), F.col(label).alias("label"), "code"))
        parts = p if parts is None else parts.unionByName(p)
    return parts


def flights_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows present more than once, their surplus copies and all rows."""
    return duplicate_counts(tables.flights(spark, folder))


def flights_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_rows(tables.flights(spark, folder))


def incomplete_flights_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Top-city flights whose actual times contradict their cancelled flag, in three classes."""
    top = fill_nulls(top_city_flights(spark, folder), DELAY_CAUSES, 0)
    flown, cancelled = F.col("cancelled") == 0, F.col("cancelled") == 1
    agg = top.agg(
        F.count(F.when(flown & any_null(ACTUALS), 1)).alias("a"),
        F.count(F.when(cancelled & any_null(ACTUALS), 1)).alias("b"),
        F.count(F.when(cancelled & all_present(DEPARTURE_ACTUALS), 1)).alias("c"))
    rows = F.array(*[F.struct(F.lit(name).alias("audit_class"), F.col(x).cast("long").alias("rows"))
                     for name, x in (("flown_missing", "a"), ("cancelled_missing", "b"),
                                     ("cancelled_departed", "c"))])
    return agg.select(F.inline(rows))


def weather_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return key_duplicates(tables.weather_hourly(spark, folder), ["location_id", "time"], "copies")



def weather_gap_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per weather site: first and last observed hour, hours expected between them, present and missing.

    A missing hour leaves every flight scheduled in it without weather, so
    this sizes how much of the enrichment can miss.  One aggregation per
    site; distinct hours are counted exactly.
    """
    w = tables.weather_hourly(spark, folder)
    per_site = w.groupBy("location_id").agg(
        F.min("time").alias("first_hour"), F.max("time").alias("last_hour"),
        F.count_distinct("time").alias("hours_present"))
    # Wall-clock hours between the two stamps (no time zone, so no DST jumps).
    expected = (F.timestamp_diff("HOUR", F.col("first_hour"), F.col("last_hour")) + 1).cast("long")
    return per_site.select(
        "location_id", "first_hour", "last_hour", expected.alias("hours_expected"),
        F.col("hours_present").cast("long").alias("hours_present"),
        (expected - F.col("hours_present")).cast("long").alias("hours_missing"))


def weather_series_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly weather of every site without gaps: missing and implausible values are filled from the hours around."""
    chosen = ["weather_code", "wind_direction_10m", "wind_direction_100m"]
    bounds = {"temperature_2m": (-35, 60), "precipitation": (0, 500), "wind_speed_10m": (0, 200), "cloud_cover": (0, 100),
              "surface_pressure": (800, 1050)}
    weather = tables.weather_hourly(spark, folder)
    whole = complete_hours(weather, "location_id", "time", [m for m in WEATHER_MEASURES if m not in chosen], chosen, bounds)
    return whole.select(*weather.columns, "filled")


def label_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Airline, airport and city texts that differ only in case or white space."""
    columns = ["airline", "airline_code", "origin", "origin_city", "dest", "dest_city"]
    return prof.spelling_variants(tables.flights(spark, folder), columns)


def flights_profile_by_day(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rows, missing cells and distinct values of every flight column per day, kept so that later rows can be added."""
    profiles = DailyProfiles(spark, output or scratch_path(spark, "daily-profiles"), "fl_date")
    profiles.add(tables.flights(spark, folder))
    return profiles.read()


def weather_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quantiles of the continuous weather measures, from which bounds for plausible values are set."""
    measures = ["temperature_2m", "surface_pressure", "wind_speed_10m", "wind_speed_100m", "wind_gusts_10m"]
    return exact_quantiles(tables.weather_hourly(spark, folder), measures, [0.001, 0.01, 0.5, 0.99, 0.999])
