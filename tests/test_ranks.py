"""Quantiles by narrowing ranges equal those of ``percentile``, ties and odd values included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from aerowx.operators.ranks import exact_quantiles

PS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]


def test_equal_to_percentile(spark):
    n = F.col("id")
    rows = spark.range(60_000, numPartitions=6).select(
        (F.sin(n.cast("double")) * F.exp(n % 40)).alias("all distinct"),
        F.when(n % 2 == 0, 0.0).otherwise(F.cos(n.cast("double"))).alias("half.ties"),
        F.when(n % 3 == 0, n % 5).alias("few"),
        F.when(n < 0, 1.0).alias("none"),
        F.when(n % 4 > 0, F.when(n % 100 == 1, float("nan")).otherwise(-n.cast("double"))).alias("nan"))
    found = {(r.column_name, r.p): r.value for r in exact_quantiles(rows, rows.columns, PS, gather=20).collect()}
    for c in rows.columns:
        want = rows.agg(F.percentile(F.col(f"`{c}`").cast("double"), F.array(*map(F.lit, PS)))).first()[0]
        for p, value in zip(PS, want or [None] * len(PS)):
            got = found[c, p]
            assert got == value or (math.isnan(got) and math.isnan(value)), (c, p, got, value)


def test_no_rows(spark):
    found = exact_quantiles(spark.range(0).selectExpr("double(id) AS x"), ["x"], [0.5]).collect()
    assert [tuple(r) for r in found] == [("x", 0.5, None)]
