"""Top-k filtering and row-level cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values of ``col``.

    Ties are broken by the smaller value in binary order, so the list does
    not depend on row order.  Counting is a partial-then-final aggregation,
    so a value holding a third of all rows is summed map-side.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).count()
    return counts.orderBy(F.desc("count"), F.asc(col)).limit(k).select(col)


def top_k_filter(df: DataFrame, cols: Sequence[str], k: int = 10, top: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Keeps rows whose value in each of ``cols`` is among that column's top ``k``.

    Each list is computed on the unfiltered input.  The lists hold at most
    ``k`` rows, a proven bound, so they are broadcast into left-semi joins and
    the large side is never shuffled.  Repeated rows stay repeated.  ``top``
    may give the lists, by column, where they are known already.
    """
    out = df
    for c in cols:
        out = out.join(F.broadcast(top[c] if top else top_k_values(df, c, k)), on=c, how="left_semi")
    return out


def value_counts(df: DataFrame, col: str, dropna: bool = True) -> DataFrame:
    """Rows per value of ``col``; NULL is left out unless ``dropna`` is False."""
    src = df.where(F.col(col).isNotNull()) if dropna else df
    return src.groupBy(col).count()


def sort_limit(df: DataFrame, order: Sequence[Column], n: int | None = None) -> DataFrame:
    """Multi-key sort with an optional first ``n`` rows (a distributed top-n when ``n`` is set)."""
    out = df.orderBy(*order)
    return out.limit(n) if n is not None else out


def any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def all_present(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def fill_nulls(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """NULL becomes ``value`` in ``cols``; other values and types stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType))
                           for c in cols})


def fill_nulls_where(df: DataFrame, cols: Sequence[str], cond: Column, value=0) -> DataFrame:
    """NULL becomes ``value`` in ``cols`` only on rows where ``cond`` holds."""
    return df.withColumns({
        c: F.when(cond, F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)))
            .otherwise(F.col(c))
        for c in cols})


def drop_incomplete_rows(df: DataFrame, flag: str, flag_value, cols: Sequence[str]) -> DataFrame:
    """Removes rows whose ``flag`` equals ``flag_value`` and that miss any of ``cols``.

    The comparison is NULL-safe: a row whose flag is NULL is kept.
    """
    return df.where(~(F.col(flag).eqNullSafe(flag_value) & any_null(cols)))


def cast_to_long(df: DataFrame, cols: Sequence[str], rounding: str = "truncate") -> DataFrame:
    """Casts ``cols`` to bigint, truncating toward zero or rounding half away from zero."""
    if rounding not in ("truncate", "half_away"):
        raise ValueError(f"unknown rounding {rounding!r}")

    def conv(c: str) -> Column:
        x = F.col(c)
        if rounding == "half_away":
            x = F.round(x, 0)
        return x.cast("long")

    return df.withColumns({c: conv(c) for c in cols})


def numeric_columns(df: DataFrame) -> list[str]:
    numeric = ("int", "bigint", "smallint", "tinyint", "double", "float")
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() in numeric or f.dataType.simpleString().startswith("decimal")]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
