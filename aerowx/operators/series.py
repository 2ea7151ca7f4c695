"""Repairs of hourly series: gaps closed, implausible values replaced."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def complete_hours(rows: DataFrame, key: str, time: str, averaged: Sequence[str], chosen: Sequence[str],
                   bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """One row per ``key`` and hour from its first to its last, with a value for every measure if there is any.

    Values outside their ``bounds`` count as missing.  An hour takes the mean
    of its distinct values for ``averaged`` measures and the smallest for
    ``chosen`` ones.  A missing mean is interpolated between the nearest hours
    with a value, or taken from the nearest at the ends; a missing chosen value
    is that of the nearest earlier hour, else of the nearest later one.
    ``filled`` counts the measures that an hour had no value for.

    Repeated rows change nothing.  Rows without a key or time are left out.  A
    series is sorted in one task; it grows with the hours it spans alone.
    """
    def valid(name: str) -> Column:
        low, high = bounds.get(name, (None, None))
        return F.col(name) if low is None else F.when(F.col(name).between(low, high), F.col(name))

    measures = [*averaged, *chosen]
    # Counted from dates and clock hours, which no session time zone changes.
    hour = F.datediff(F.col(time).cast("date"), F.lit("1970-01-01").cast("date")) * 24 + F.hour(time)
    rows = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    values = rows.select(key, hour.alias("hour"), *[valid(m).alias(m) for m in measures]).groupBy(key, "hour").agg(
        *[F.collect_set(F.col(m).cast("double")).alias(m) for m in averaged], *[F.min(m).alias(m) for m in chosen])
    values = values.withColumns({m: F.aggregate(F.array_sort(m), F.lit(0.0), lambda a, x: a + x) / F.nullif(F.size(m), F.lit(0))
                                 for m in averaged})
    hours = values.groupBy(key).agg(F.min("hour").alias("first"), F.max("hour").alias("last")).select(
        key, F.explode(F.sequence("first", "last")).alias("hour"))
    # Both frames grow row by row.  One that ends at the last row would be read again for every hour.
    before, after = [Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
                     for order in (F.col("hour"), F.col("hour").desc())]
    found = hours.join(values, [key, "hour"], "left")
    filled = sum((F.col(m).isNull().cast("int") for m in measures), F.lit(0))
    ends = {}
    for m in measures:
        known = F.when(F.col(m).isNotNull(), F.struct("hour", F.col(m).alias("value")))
        ends |= {f"{m}_before": F.last(known, ignorenulls=True).over(before), f"{m}_after": F.last(known, ignorenulls=True).over(after)}
    found = found.select(key, "hour", filled.alias("filled"), *[c.alias(n) for n, c in ends.items()])

    def repaired(m: str) -> Column:
        a, b = F.col(f"{m}_before"), F.col(f"{m}_after")
        nearest = F.coalesce(a["value"], b["value"])
        if m in chosen:
            return nearest
        between = a["value"] + (b["value"] - a["value"]) * (F.col("hour") - a["hour"]) / (b["hour"] - a["hour"])
        return F.round(F.when(a["hour"] < b["hour"], between).otherwise(nearest), 6)

    return found.select(key, F.expr(f"{EPOCH} + make_dt_interval(0, hour)").alias(time),
                        *[repaired(m).alias(m) for m in measures], "filled")
