"""Metrics of several groupings from one pass over the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def counted(where: Column) -> Column:
    """1 for rows that fulfil ``where``, else 0 (also where it is NULL)."""
    return F.when(where, F.lit(1)).otherwise(F.lit(0)).cast("long")


def metrics_by(rows: DataFrame, keys: Sequence[str], sums: Mapping[str, Column]) -> DataFrame:
    """The sum of every metric per combination of ``keys``; NULL is a value like any other.

    A metric is a column per row.  One that concerns some rows only is a
    ``when``, so metrics with different filters share the pass.
    """
    return rows.groupBy(*keys).agg(*[F.sum(value).alias(name) for name, value in sums.items()])


def grouped_metrics(rows: DataFrame, groupings: Mapping[str, Sequence[str]], sums: Mapping[str, Column]) -> DataFrame:
    """The metrics of :func:`metrics_by` for each of several ``groupings`` of the same rows.

    Returns ``grouped_by`` (the grouping's name), all grouping columns (NULL
    where a grouping leaves one out) and the metrics.  The rows are read and
    aggregated once, by all columns together; the groupings are then formed from
    those sums, so their number costs next to nothing.  Each name must stand for
    other columns.  Without rows there are no groups, the grand total included.
    """
    keys = list(dict.fromkeys(k for columns in groupings.values() for k in columns))
    # A grouping is told by one bit per column, set where the column is left out; the first column has the highest bit.
    names = {sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in columns): name
             for name, columns in groupings.items()}
    if len(names) < len(groupings):
        raise ValueError("two groupings have the same columns")
    detail = metrics_by(rows, keys, {**sums, "__rows": F.lit(1)})
    found = detail.groupingSets([list(columns) for columns in groupings.values()], *keys).agg(
        F.grouping_id().alias("__grouping"), *[F.sum(name).alias(name) for name in [*sums, "__rows"]]).where("__rows > 0")
    name = F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col("__grouping").cast("int"))
    return found.select(name.alias("grouped_by"), *keys, *sums)
