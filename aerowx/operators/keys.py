"""Consecutive surrogate keys, keys that survive a reload, and one row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.session import reliable_checkpoint


def consecutive_key(df: DataFrame, name: str, order: Sequence[str | Column] | None = None,
                    partitions: int | None = None, group: Sequence[str] | None = None,
                    start: int = 1) -> DataFrame:
    """Adds ``name`` = start, start + 1, ... over all rows, in ``order`` when given.

    With ``group`` the numbering restarts in every group (a dense rank per
    group when the ordered values are distinct).

    A global ``row_number()`` would pull every row into one task.  Instead
    rows are range-partitioned on ``group`` and ``order`` (or left where they
    are), each row takes its position inside its partition, and a
    partition's offset is the number of rows of the same group in the
    partitions before it.  The offset table has one row per partition (and
    group present in it), so it stays small.

    The positions are taken once and written to the shared checkpoint folder,
    so a task re-run after a lost executor cannot renumber rows.  Ties in
    ``order`` are numbered in an unspecified but fixed way.
    """
    group = list(group or [])
    sort_cols = [*group, *(order or [])]
    staged = df
    if sort_cols:
        if partitions:
            staged = staged.repartitionByRange(partitions, *sort_cols)
        else:
            staged = staged.repartitionByRange(*sort_cols)
        staged = staged.sortWithinPartitions(*sort_cols)
    tagged = staged.select("*", F.spark_partition_id().alias("__pid"),
                           F.monotonically_increasing_id().alias("__mid"))
    tagged = reliable_checkpoint(tagged)
    counts = tagged.groupBy("__pid", *group).agg(F.count(F.lit(1)).alias("__n"),
                                                 F.min("__mid").alias("__base"))
    before = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", *group, "__base",
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    if not group:
        # One row per partition: a bound fixed by the partition count.
        offsets = F.broadcast(offsets)
    # With groups the table has one row per partition and group present in
    # it; it comes out of a shuffle, so adaptive execution sizes it at run
    # time and broadcasts it when small.
    keyed = tagged.join(offsets, on=["__pid", *group], how="inner")
    return keyed.select(
        (F.col("__off") + (F.col("__mid") - F.col("__base")) + start).cast("long").alias(name),
        *[F.col(c) for c in df.columns])


class KeptKeys:
    """Numbers rows as :func:`consecutive_key` does, except that natural keys numbered by an earlier load keep their number.

    ``stored`` maps each key's name to what earlier loads assigned: the natural
    key's columns, the key itself and ``first_load``, the load that gave it.
    New natural keys continue from the highest key ever given, in ascending
    order.  After use, ``assigned`` holds what to store for the next load.  It
    also lists natural keys that this load lacks, so they get their old number
    if they come back.
    """

    def __init__(self, stored: Mapping[str, DataFrame], load: int):
        self.stored, self.load = stored, load
        self.assigned: dict[str, DataFrame] = {}

    def __call__(self, rows: DataFrame, name: str, natural: Sequence[str]) -> DataFrame:
        """``rows``, one for each natural key, with ``name`` added."""
        known = self.stored.get(name)
        if known is None:
            keyed = consecutive_key(rows, name, natural)
            self.assigned[name] = keyed.select(*natural, name, F.lit(self.load).alias("first_load"))
            return keyed
        highest = known.agg(F.coalesce(F.max(name), F.lit(0))).first()[0]
        given = known.select(*[F.col(c).alias(f"__{c}") for c in natural], name)
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in natural])
        matched = reliable_checkpoint(rows.join(given, same, "left").select(name, *rows.columns))
        new = consecutive_key(matched.where(F.col(name).isNull()).drop(name), name, natural, start=highest + 1)
        self.assigned[name] = known.unionByName(new.select(*natural, name, F.lit(self.load).alias("first_load")))
        return matched.where(F.col(name).isNotNull()).unionByName(new)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that comes first in ascending ``order`` (then by the other columns).

    Uses a mergeable ``min`` over a struct led by the order columns instead of
    a window partitioned by the key, so a key holding a third of all rows is
    reduced map-side rather than sorted in one task.  NULL order values sort
    first, as in an ascending sort.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("__first"))
    return picked.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in order + rest]).select(*df.columns)
