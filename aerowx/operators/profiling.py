"""Column profiles: missing values, distinct values, summaries, quantiles, outliers,
histograms and kernel densities.

Exact quantiles use Spark's ``percentile`` (linear interpolation at position
``p * (n - 1)``), a mergeable aggregate whose state grows with the number of
distinct values, not rows.  Statistics that need a first result (fences,
bin edges, bandwidths) take it as a handful of scalars and run a second
fully code-generated pass with them as literals, the way a scalar subquery
is executed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions.scalar import round_ratio
from aerowx.operators.quality import unpivot_row


def stacked(df: DataFrame, cols: Sequence[str], value_type: str = "double") -> DataFrame:
    """``(column_name, value)`` rows for every non-null cell of ``cols``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
                      for c in cols])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def null_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, missing_count, missing_pct`` (percent rounded half away to 2 places)."""
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"__n{i}") for i, c in enumerate(cols)])
    out = unpivot_row(agg, [(c, {"missing_count": F.col(f"__n{i}"), "rows": F.col("__rows")})
                            for i, c in enumerate(cols)], ["missing_count", "rows"])
    return out.select(F.col("column").alias("column_name"), "missing_count",
                      F.coalesce(round_ratio(F.col("missing_count") * 100, F.col("rows")), F.lit(0.0))
                      .alias("missing_pct"))


def distinct_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, distinct_count, distinct_values`` (binary order, NULL left out).

    Values are de-duplicated in a distributed shuffle first; only the
    distinct values of one column are gathered into its output row.
    """
    distinct = stacked(df, cols, "string").distinct()
    return (distinct.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("distinct_count"),
                 F.sort_array(F.collect_list("value")).alias("distinct_values"))
            .unionByName(_absent_columns(df.sparkSession, cols, distinct,
                                         "distinct_count bigint, distinct_values array<string>",
                                         (0, []))))


def _absent_columns(spark: SparkSession, cols, present: DataFrame, ddl: str, empty: tuple) -> DataFrame:
    """Rows for columns with no values at all (so every column gets a row)."""
    every = spark.createDataFrame([(c, *empty) for c in cols], f"column_name string, {ddl}")
    return every.join(present.select("column_name").distinct(), "column_name", "left_anti")


def categorical_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, count, unique, top, freq``; ties for top go to the smallest value."""
    counts = stacked(df, cols, "string").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("best"))
    present = per_col.select("column_name", "count", "unique", F.col("best.v").alias("top"),
                             (-F.col("best.neg")).cast("long").alias("freq"))
    absent = _absent_columns(df.sparkSession, cols, present,
                             "count bigint, unique bigint, top string, freq bigint", (0, 0, None, None))
    return present.unionByName(absent)


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, count, mean, std, min, q25, q50, q75, max`` in one aggregation pass."""
    exprs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        exprs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                  F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                  F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}")]
    agg = df.agg(*exprs)
    items = [(c, {"count": F.col(f"c{i}"), "mean": F.col(f"m{i}"),
                  "std": F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}")),
                  "min": F.col(f"lo{i}"), "q25": F.col(f"q{i}")[0], "q50": F.col(f"q{i}")[1],
                  "q75": F.col(f"q{i}")[2], "max": F.col(f"hi{i}")})
             for i, c in enumerate(cols)]
    out = unpivot_row(agg, items, ["count", "mean", "std", "min", "q25", "q50", "q75", "max"])
    return out.withColumnRenamed("column", "column_name")


def quantiles(df: DataFrame, cols: Sequence[str], ps: Sequence[float]) -> DataFrame:
    """``column_name, p, value``: exact interpolated quantiles, NULL for an empty column."""
    arr = F.array(*[F.lit(float(p)) for p in ps])
    agg = df.agg(*[F.percentile(F.col(c).cast("double"), arr).alias(f"q{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"),
                     F.col(f"q{i}")[j].alias("value"))
            for i, c in enumerate(cols) for j, p in enumerate(ps)]
    return agg.select(F.inline(F.array(*rows)))


def approx_quantiles(df: DataFrame, cols: Sequence[str], ps: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """``column_name, p, value`` with rank error about ``1 / accuracy`` (a mergeable sketch)."""
    arr = F.array(*[F.lit(float(p)) for p in ps])
    agg = df.agg(*[F.percentile_approx(F.col(c).cast("double"), arr, accuracy).alias(f"q{i}")
                   for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"),
                     F.col(f"q{i}")[j].alias("value"))
            for i, c in enumerate(cols) for j, p in enumerate(ps)]
    return agg.select(F.inline(F.array(*rows)))


def approx_distinct(df: DataFrame, exprs: dict, rsd: float = 0.01) -> DataFrame:
    """``column_name, estimate``: HyperLogLog++ distinct counts of non-null values.

    Values are first de-duplicated per column in a map-side combining
    shuffle, so the sketch sees each value about once instead of once per
    row: a precise sketch (``rsd`` 0.01, a 5% error is five standard
    deviations) would otherwise cost far more per row than the hash
    aggregate in front of it.  A column without values gets 0.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), e.cast("string").alias("value"))
                      for name, e in exprs.items()])
    values = df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    present = values.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("estimate"))
    return present.unionByName(_absent_columns(df.sparkSession, list(exprs), present, "estimate bigint", (0,)))


def quartile_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> dict[str, tuple]:
    """Per column ``(q1, q3, lower, upper)`` as driver scalars (one row of results)."""
    arr = F.array(F.lit(0.25), F.lit(0.75))
    row = df.agg(*[F.percentile(F.col(c).cast("double"), arr).alias(f"q{i}")
                   for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        q = row[f"q{i}"]
        if q is None:
            out[c] = (None, None, None, None)
        else:
            q1, q3 = q
            out[c] = (q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def iqr_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """``column_name, q1, q3, lower_fence, upper_fence, outliers`` (strictly outside the fences)."""
    fences = quartile_fences(df, cols, k)
    agg = df.agg(*[_outside(c, fences[c]).alias(f"o{i}") for i, c in enumerate(cols)])
    items = [(c, {"q1": F.lit(fences[c][0]).cast("double"), "q3": F.lit(fences[c][1]).cast("double"),
                  "lower_fence": F.lit(fences[c][2]).cast("double"),
                  "upper_fence": F.lit(fences[c][3]).cast("double"), "outliers": F.col(f"o{i}")})
             for i, c in enumerate(cols)]
    out = unpivot_row(agg, items, ["q1", "q3", "lower_fence", "upper_fence", "outliers"])
    return out.withColumnRenamed("column", "column_name")


def _outside(c: str, fence: tuple):
    lo, hi = fence[2], fence[3]
    if lo is None:
        return F.lit(0).cast("long")
    x = F.col(c).cast("double")
    return F.count(F.when((x < lo) | (x > hi), 1))


def clamp_to_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Replaces values outside the fences by the nearest fence; NULL stays NULL."""
    fences = quartile_fences(df, cols, k)
    repl = {}
    for c in cols:
        lo, hi = fences[c][2], fences[c][3]
        if lo is None:
            continue
        x = F.col(c)
        t = df.schema[c].dataType
        repl[c] = (F.when(x < lo, F.lit(lo).cast(t)).when(x > hi, F.lit(hi).cast(t)).otherwise(x))
    return df.withColumns(repl) if repl else df


def boxplot(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """``column_name, q1, median, q3, whisker_low, whisker_high, outliers``."""
    arr = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    row = df.agg(*[F.percentile(F.col(c).cast("double"), arr).alias(f"q{i}")
                   for i, c in enumerate(cols)]).first()
    exprs, items = [], []
    for i, c in enumerate(cols):
        q = row[f"q{i}"]
        x = F.col(c).cast("double")
        if q is None:
            exprs += [F.lit(None).cast("double").alias(f"wl{i}"), F.lit(None).cast("double").alias(f"wh{i}"),
                      F.lit(0).cast("long").alias(f"o{i}")]
            q = (None, None, None)
        else:
            lo, hi = q[0] - k * (q[2] - q[0]), q[2] + k * (q[2] - q[0])
            exprs += [F.min(F.when(x >= lo, x)).alias(f"wl{i}"), F.max(F.when(x <= hi, x)).alias(f"wh{i}"),
                      F.count(F.when((x < lo) | (x > hi), 1)).alias(f"o{i}")]
        items.append((c, {"q1": F.lit(q[0]).cast("double"), "median": F.lit(q[1]).cast("double"),
                          "q3": F.lit(q[2]).cast("double"), "whisker_low": F.col(f"wl{i}"),
                          "whisker_high": F.col(f"wh{i}"), "outliers": F.col(f"o{i}")}))
    agg = df.agg(*exprs)
    out = unpivot_row(agg, items, ["q1", "median", "q3", "whisker_low", "whisker_high", "outliers"])
    return out.withColumnRenamed("column", "column_name")


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """``column_name, bin, lower, upper, n``: equal-width bins from min to max, last bin closed.

    Empty bins appear with 0.  A constant column gives one bin; a column with
    no values gives none.  A value's bin follows the stated edges exactly
    (``lower <= v < upper``), correcting the arithmetic estimate by one bin
    where floating-point rounding would put it across an edge.
    """
    spark = df.sparkSession
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    edges, grid = {}, []
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            edges[c] = (lo, hi, 0.0, 1)
            grid.append((c, 0, lo, hi))
        else:
            w = (hi - lo) / bins
            edges[c] = (lo, hi, w, bins)
            grid += [(c, b, lo + b * w, lo + (b + 1) * w) for b in range(bins)]
    if not grid:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, n long")
    bin_expr = None
    for c, (lo, hi, w, nb) in edges.items():
        x = F.col("value")
        if nb == 1:
            b = F.lit(0)
        else:
            est = F.least(F.greatest(F.floor((x - lo) / w), F.lit(0)), F.lit(nb - 1)).cast("int")
            lower = F.lit(lo) + est * F.lit(w)
            upper = F.lit(lo) + (est + 1) * F.lit(w)
            b = (F.when((x < lower) & (est > 0), est - 1)
                 .when((x >= upper) & (est < nb - 1), est + 1).otherwise(est))
        cond = F.col("column_name") == c
        bin_expr = F.when(cond, b) if bin_expr is None else bin_expr.when(cond, b)
    counts = (stacked(df, list(edges)).select("column_name", bin_expr.cast("int").alias("bin"))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    frame = spark.createDataFrame(grid, "column_name string, bin int, lower double, upper double")
    return (frame.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


# Beyond this many bandwidths a Gaussian term is below the smallest double and adds exactly 0.
KDE_CUTOFF_BANDWIDTHS = 39.0


def kernel_density(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """``column_name, point, x, density``: Gaussian KDE with Scott's bandwidth ``s * n^(-1/5)``.

    Values are first reduced to (value, count).  Each distinct value is paired
    only with grid points within :data:`KDE_CUTOFF_BANDWIDTHS` bandwidths, found
    by an equi-join on a bucket of that width (a banded join, not all pairs);
    every term left out is exactly 0 in double precision.
    """
    spark = df.sparkSession
    row = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)],
                 *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
                 *[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    params, grid = {}, []
    for i, c in enumerate(cols):
        n, s, lo, hi = row[f"n{i}"], row[f"s{i}"], row[f"lo{i}"], row[f"hi{i}"]
        if n is None or n < 2 or s is None or s == 0:
            continue
        h = s * n ** (-0.2)
        width = KDE_CUTOFF_BANDWIDTHS * h
        params[c] = (n, h, width)
        for p in range(points):
            x = lo + p * (hi - lo) / (points - 1)
            grid.append((c, p, x, int(math.floor(x / width))))
    schema = "column_name string, point int, x double, density double"
    if not grid:
        return spark.createDataFrame([], schema)
    width_expr = None
    for c, (_, _, width) in params.items():
        cond = F.col("column_name") == c
        width_expr = F.when(cond, F.lit(width)) if width_expr is None else width_expr.when(cond, F.lit(width))
    values = (stacked(df, list(params)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
              .withColumn("bucket", F.floor(F.col("value") / width_expr).cast("long"))
              .withColumn("near", F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1))))
    g = spark.createDataFrame(grid, "column_name string, point int, x double, near long")
    pairs = values.join(g, ["column_name", "near"], "inner")
    h_expr, n_expr = None, None
    for c, (n, h, _) in params.items():
        cond = F.col("column_name") == c
        h_expr = F.when(cond, F.lit(h)) if h_expr is None else h_expr.when(cond, F.lit(h))
        n_expr = F.when(cond, F.lit(float(n))) if n_expr is None else n_expr.when(cond, F.lit(float(n)))
    z = (F.col("x") - F.col("value")) / h_expr
    term = F.col("cnt") * F.exp(-(z * z) / 2)
    dens = (pairs.groupBy("column_name", "point", "x").agg(F.sum(term).alias("s"))
            .select("column_name", "point", "x",
                    (F.col("s") / (n_expr * h_expr * math.sqrt(2 * math.pi))).alias("density")))
    full = spark.createDataFrame([(c, p, x) for c, p, x, _ in grid], "column_name string, point int, x double")
    return (full.join(dens.drop("x"), ["column_name", "point"], "left")
            .select("column_name", "point", "x", F.coalesce("density", F.lit(0.0)).alias("density")))


def spelling_variants(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Texts of each column that differ only in case or white space, with the most frequent spelling of each label.

    Returns ``column_name``, ``spelling``, its ``row_count``, the label's
    ``main_spelling`` (ties go to the smallest) and ``label_rows``, for labels
    with more than one spelling.  NULL is no label.  Spellings are counted
    before anything is compared, so a label in a third of the rows is one row.
    """
    texts = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])).alias("s"))
    counts = texts.select("s.*").where(F.col("spelling").isNotNull()).groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("row_count"))
    label = F.trim(F.regexp_replace(F.lower("spelling"), r"(?U)\s+", " "))
    counts = counts.withColumn("label", label)
    labels = counts.groupBy("column_name", "label").agg(
        F.min(F.struct(-F.col("row_count"), "spelling"))["spelling"].alias("main_spelling"), F.sum("row_count").alias("label_rows"),
        F.count(F.lit(1)).alias("spellings")).where("spellings > 1")
    return counts.join(labels, ["column_name", "label"]).select("column_name", "spelling", "row_count", "main_spelling", "label_rows")
