"""Generic data-quality measurements.

Each measurement over a table is a single aggregation pass that computes all
columns at once, unpivoted afterwards into one row per column; nothing is
collected to the driver except schema metadata.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions.scalar import numeric_like


def unpivot_row(one_row: DataFrame, items: Sequence[tuple[str, Mapping[str, Column]]],
                fields: Sequence[str]) -> DataFrame:
    """Turns a one-row aggregate into one row per item.

    ``items`` is ``[(name, {field: expr over the aggregate row})]``; the result
    has ``column`` plus ``fields``.
    """
    rows = [F.struct(F.lit(name).alias("column"), *[exprs[f].alias(f) for f in fields])
            for name, exprs in items]
    return one_row.select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column, null_count, rows`` for every column in ``cols``, in one pass."""
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"__n{i}") for i, c in enumerate(cols)])
    return unpivot_row(agg, [(c, {"null_count": F.col(f"__n{i}"), "rows": F.col("__rows")})
                             for i, c in enumerate(cols)], ["null_count", "rows"])


def range_violations(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """``column, lower, upper, out_of_range, min_offender, max_offender``; NULL values pass."""
    exprs = []
    for i, (c, (lo, hi)) in enumerate(bounds.items()):
        bad = (F.col(c) < lo) | (F.col(c) > hi)
        exprs += [F.count(F.when(bad, 1)).alias(f"__o{i}"),
                  F.min(F.when(bad, F.col(c))).cast("double").alias(f"__lo{i}"),
                  F.max(F.when(bad, F.col(c))).cast("double").alias(f"__hi{i}")]
    agg = df.agg(*exprs)
    items = [(c, {"lower": F.lit(float(lo)), "upper": F.lit(float(hi)),
                  "out_of_range": F.col(f"__o{i}"), "min_offender": F.col(f"__lo{i}"),
                  "max_offender": F.col(f"__hi{i}")})
             for i, (c, (lo, hi)) in enumerate(bounds.items())]
    return unpivot_row(agg, items, ["lower", "upper", "out_of_range", "min_offender", "max_offender"])


def mixed_types(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column, numeric_like, other, status``: WARNING when a text column holds both kinds."""
    exprs = []
    for i, c in enumerate(cols):
        exprs += [F.count(F.when(numeric_like(c), 1)).alias(f"__num{i}"),
                  F.count(F.when(~numeric_like(c), 1)).alias(f"__oth{i}")]
    agg = df.agg(*exprs)
    items = [(c, {"numeric_like": F.col(f"__num{i}"), "other": F.col(f"__oth{i}")})
             for i, c in enumerate(cols)]
    out = unpivot_row(agg, items, ["numeric_like", "other"])
    return out.withColumn("status", F.when((F.col("numeric_like") > 0) & (F.col("other") > 0),
                                           F.lit("WARNING")).otherwise(F.lit("PASS")))


def key_duplicates(df: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """Keys present in more than one row, with their number of rows (map-side combined)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1))


def schema_diff(spark, df: DataFrame, expected: Sequence[tuple[str, str]]) -> DataFrame:
    """``column, expected_type, actual_type, status`` (PASS, MISMATCH, MISSING or EXTRA).

    Works on schema metadata only; no data is read.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    exp = dict(expected)
    rows = []
    for name, t in expected:
        a = actual.get(name)
        status = "MISSING" if a is None else ("PASS" if a == t else "MISMATCH")
        rows.append((name, t, a, status))
    for name, a in actual.items():
        if name not in exp:
            rows.append((name, None, a, "EXTRA"))
    return spark.createDataFrame(
        rows, "column string, expected_type string, actual_type string, status string")


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row ``violations``: rows with a NULL key or a key shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))),
                                  F.lit(0)).cast("long").alias("violations"))


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """One row ``violations``: rows sharing a non-null value with another row."""
    per_val = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return per_val.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                       .cast("long").alias("violations"))


def foreign_key_violations(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row ``violations``: child rows whose non-null value is absent from the parent."""
    keys = parent.select(F.col(parent_col).alias("__pk")).distinct()
    orphans = child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("__pk"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations"))


def foreign_keys_violations(child: DataFrame, keys: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """``column, violations`` as :func:`foreign_key_violations` counts them, for several integer columns in one pass over ``child``.

    ``keys`` maps each column to its parent and the parent's column.  Equal
    values are counted together before anything is shuffled.
    """
    values = (child.unpivot([], [*keys], "column", "value").where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    present = reduce(DataFrame.unionByName, [parent.select(F.lit(c).alias("column"), F.col(key).alias("value"))
                                             for c, (parent, key) in keys.items()])
    orphans = values.join(present, ["column", "value"], "left_anti")
    counts = orphans.agg(*[F.coalesce(F.sum(F.when(F.col("column") == c, F.col("rows"))), F.lit(0)).alias(f"__v{i}")
                           for i, c in enumerate(keys)])
    return unpivot_row(counts, [(c, {"violations": F.col(f"__v{i}")}) for i, c in enumerate(keys)], ["violations"])
