"""Label and ordinal encoders.

A label code is the 0-based rank of a value among the distinct non-null
values of its column, in binary text order.  The dictionary is fitted on the
distinct values only (one shuffle for all columns together), so its size
follows the number of labels, not the number of rows, and then joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from aerowx.operators.keys import consecutive_key


def label_dictionary(df: DataFrame, cols: Sequence[str], include_null: bool = False) -> DataFrame:
    """``(column_name, label, code)`` for every distinct value of ``cols``.

    All columns are unpivoted into one stream and de-duplicated in one
    shuffle with map-side combining; a label repeated in a third of the rows
    collapses before the shuffle.  Codes are dense and 0-based per column
    over the non-null labels, in binary label order.  With ``include_null`` a column that holds
    NULL also gets a row with a NULL label and a NULL code, so one small
    table answers both "what codes" and "which values occur".
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label"))
        for c in cols])).alias("s")).select("s.*")
    # Kept once: numbering samples, counts and writes these rows, and each
    # of those reads the same small set instead of re-deriving it.
    distinct = stacked.distinct().persist(StorageLevel.MEMORY_AND_DISK)
    # Codes are positions in (column, label) order, numbered without
    # gathering a column's labels into one task (see consecutive_key).
    coded = consecutive_key(distinct.where(F.col("label").isNotNull()), "code",
                            order=["label"], group=["column_name"], start=0)
    coded = coded.select("column_name", "label", "code")
    if not include_null:
        return coded
    nulls = (distinct.where(F.col("label").isNull())
             .select("column_name", "label", F.lit(None).cast("long").alias("code")))
    return coded.unionByName(nulls)


def label_encode(df: DataFrame, cols: Mapping[str, str], dictionary: DataFrame | None = None,
                 max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Appends one code column per ``{source: output}``; NULL labels get NULL codes.

    ``dictionary`` may be given when it was already built (and size-checked)
    for more columns; otherwise it is fitted on ``df``.
    """
    if dictionary is None:
        dictionary = broadcast_if_small(label_dictionary(df, list(cols)), max_rows)
    out = df
    for src, dst in cols.items():
        d = dictionary.where((F.col("column_name") == src) & F.col("label").isNotNull()).select(
            F.col("label").alias(f"__lbl_{dst}"), F.col("code").alias(dst))
        out = out.join(d, on=F.col(src) == F.col(f"__lbl_{dst}"), how="left").drop(f"__lbl_{dst}")
    return out


def encode_combinations(df: DataFrame, cols: Sequence[str], encode: Callable[[DataFrame], DataFrame],
                        combinations: DataFrame | None = None) -> DataFrame:
    """Appends the columns that ``encode`` adds to the distinct combinations of ``cols``, in one join.

    ``encode`` must keep one row for each combination.  Its joins then run over
    the few combinations, so a row of ``df`` is looked up once however many codes
    it gets.  ``combinations`` may be given where they are known; it must hold all of ``df``.
    """
    if combinations is None:
        combinations = df.select(*cols).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    coded = encode(combinations)
    coded = broadcast_if_small(coded.withColumnsRenamed({c: f"__by_{c}" for c in cols}))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__by_{c}")) for c in cols])
    return df.join(coded, same, "left").drop(*[f"__by_{c}" for c in cols])


def ordinal_code(c: str | Column, categories: Sequence[str]) -> Column:
    """0-based position of the value in ``categories``; NULL for any other value."""
    col = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(x) for x in categories]), col) - 1
    return F.when(pos >= 0, pos).cast("long")


class UnknownCategoryError(ValueError):
    """Raised when a column holds values outside its fixed category list."""


def require_categories(df: DataFrame, cols: Sequence[str], categories: Sequence[str],
                       examples: int = 5) -> None:
    """Fails, before anything is written, when any of ``cols`` holds a value outside ``categories``.

    This is a separate action rather than an error raised inside a column
    expression: the optimizer may evaluate a projection before the filters
    that come earlier in the plan (for example when it infers a not-null
    condition and pushes it into the scan), which would raise on rows the
    filters were meant to remove.  A NULL value counts as unknown.
    """
    allowed = F.array(*[F.lit(x) for x in categories])
    bad = None
    for c in cols:
        unknown = F.coalesce(~F.array_contains(allowed, F.col(c)), F.lit(True))
        bad = unknown if bad is None else (bad | unknown)
    found = df.where(bad).select(*cols).limit(examples).collect()
    if found:
        raise UnknownCategoryError(
            f"values outside the category list in {list(cols)}: {[tuple(r) for r in found]}")


def require_listed(dictionary: DataFrame, cols: Sequence[str], categories: Sequence[str],
                   examples: int = 5) -> None:
    """As :func:`require_categories`, checked on a value dictionary built with NULLs included."""
    allowed = F.array(*[F.lit(x) for x in categories])
    bad = (dictionary.where(F.col("column_name").isin(list(cols))
                            & F.coalesce(~F.array_contains(allowed, F.col("label")), F.lit(True)))
           .select("column_name", "label").limit(examples).collect())
    if bad:
        raise UnknownCategoryError(f"values outside the category list: {[tuple(r) for r in bad]}")
