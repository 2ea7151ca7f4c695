"""Long hourly series are completed in time that grows with their length.  The rows are made up for the test."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from aerowx.operators.series import complete_hours


def test_long_series_take_no_time_per_pair_of_hours(spark):
    def completed(hours: int) -> float:
        rows = spark.range(0, hours, 2).select(F.lit(1).alias("site"), F.expr(
            "timestamp_ntz '2001-01-01 00:00:00' + make_dt_interval(0, cast(id as int))").alias("time"), F.col("id").cast("double").alias("v"))
        began = time.monotonic()
        found = complete_hours(rows, "site", "time", ["v"], [], {}).agg(F.count("v"), F.sum("v"), F.sum("filled")).first()
        assert tuple(found) == (hours - 1, sum(range(hours - 1)), hours // 2 - 1)
        return time.monotonic() - began

    completed(1000)
    assert completed(200_000) < 30
