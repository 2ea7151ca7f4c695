"""Reconciliation of the two weather sources: the semicolon export and the hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.operators.quality import unpivot_row
from aerowx.plans.schema import WEATHER_MEASURES
from aerowx.sources.feed import FEED_MEASURES

TOLERANCE = 0.005


def _single_keys(df: DataFrame, measures: list[str], prefix: str) -> DataFrame:
    """Keys present exactly once, with that row's measures (combined map-side)."""
    g = df.groupBy("location_id", "tkey").agg(F.count(F.lit(1)).alias("n"),
                                              F.min(F.struct(*measures)).alias("m"))
    return g.where(F.col("n") == 1).select(
        "location_id", "tkey", F.lit(True).alias(f"{prefix}present"),
        *[F.col(f"m.{m}").cast("double").alias(f"{prefix}{i}") for i, m in enumerate(measures)])


def reconcile_weather_sources(feed: DataFrame, hourly: DataFrame) -> DataFrame:
    """``column_name, matched_keys, only_feed, only_hourly, differing`` per hourly measure.

    Only keys occurring exactly once in each source take part.  A matched
    value differs when the two are more than 0.005 apart or exactly one is NULL.
    """
    f = _single_keys(feed.withColumn("tkey", F.col("time")), FEED_MEASURES, "f")
    h = _single_keys(hourly.withColumn("tkey", F.date_format("time", "yyyy-MM-dd'T'HH:mm")),
                     WEATHER_MEASURES, "h")
    both = f.join(h, ["location_id", "tkey"], "full_outer")
    matched = F.col("fpresent").isNotNull() & F.col("hpresent").isNotNull()
    exprs = [F.count(F.when(matched, 1)).alias("matched"),
             F.count(F.when(F.col("fpresent").isNotNull() & F.col("hpresent").isNull(), 1)).alias("of"),
             F.count(F.when(F.col("hpresent").isNotNull() & F.col("fpresent").isNull(), 1)).alias("oh")]
    for i in range(len(WEATHER_MEASURES)):
        a, b = F.col(f"f{i}"), F.col(f"h{i}")
        differs = (F.abs(a - b) > TOLERANCE) | (a.isNull() != b.isNull())
        exprs.append(F.count(F.when(matched & differs, 1)).alias(f"d{i}"))
    agg = both.agg(*exprs)
    items = [(m, {"matched_keys": F.col("matched"), "only_feed": F.col("of"), "only_hourly": F.col("oh"),
                  "differing": F.col(f"d{i}")}) for i, m in enumerate(WEATHER_MEASURES)]
    out = unpivot_row(agg, items, ["matched_keys", "only_feed", "only_hourly", "differing"])
    return out.withColumnRenamed("column", "column_name")
