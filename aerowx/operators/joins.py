"""Size-checked joins, lookups and the time-bucket weather join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.session import JOINS_SHUFFLE_BY_ALL_KEYS

# Default ceilings on a side that may be copied to every executor: rows, and
# bytes estimated from the row count and the schema's per-type widths.  A
# dimension, dictionary or weather table above either is joined with a
# shuffle instead.
DEFAULT_BROADCAST_ROWS = 5_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


# Bytes per value by type name, as Spark's planner estimates them.
TYPE_BYTES = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "date": 4, "float": 4,
              "bigint": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8, "string": 20, "binary": 100}


def estimated_row_bytes(df: DataFrame) -> int:
    """Per-row width from the schema; nested and unknown types count 100 bytes."""
    def size(t: str) -> int:
        if t.startswith("decimal"):
            return 16
        return TYPE_BYTES.get(t, 100)
    return sum(size(f.dataType.simpleString()) for f in df.schema.fields) + 8


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Marks ``df`` for broadcast only when its counted size is under both bounds.

    The frame is persisted first, so counting it and joining it read the same
    materialised rows (and a lost block is recomputed from deterministic
    lineage).  Above a bound the frame is returned as is and the join
    shuffles both sides; adaptive execution can still pick a broadcast from
    run-time sizes and split skewed partitions.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(df) if _is_small(df, max_rows, max_bytes) else df


def _is_small(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    rows = df.count()
    return rows <= max_rows and rows * estimated_row_bytes(df) <= max_bytes


def beside_by_day(df: DataFrame, day: str, table: DataFrame, table_day: str, max_rows: int = DEFAULT_BROADCAST_ROWS,
                  always: bool = False) -> tuple[DataFrame, DataFrame]:
    """Prepares ``df`` and ``table`` for any number of joins on the day and further columns.

    A small table is marked for broadcast, and ``df`` stays where it is unless
    ``always`` asks for its days to be brought together.  Otherwise, within
    :func:`aerowx.session.wide_row_steps`, both are shuffled by day, once: every
    join that includes the day finds its rows in place, whatever else it
    compares, and keeps one partition of the table in memory at a time.
    Elsewhere each join shuffles both sides by all its columns.
    """
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    if _is_small(table, max_rows):
        return df.hint("rebalance", day) if always else df, F.broadcast(table)
    if df.sparkSession.conf.get(JOINS_SHUFFLE_BY_ALL_KEYS) == "true":
        return df, table
    return df.repartition(day), table.repartition(table_day).hint("shuffle_hash")


def lookup(df: DataFrame, mapping: DataFrame, on: Sequence[str] | str,
           max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join to a small mapping; unmatched rows keep NULLs and no row is added.

    ``mapping`` must be unique on ``on``; that is what keeps the row count.
    """
    return df.join(broadcast_if_small(mapping, max_rows), on=on, how="left")


def prefixed(df: DataFrame, prefix: str, keep: Sequence[str]) -> DataFrame:
    """Adds ``prefix`` to every column but the ``keep`` (join key) columns."""
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(prefix + c)
                       for c in df.columns])


def time_bucket_join(flights: DataFrame, weather: DataFrame,
                     flight_keys: Sequence[str], weather_keys: Sequence[str],
                     prefix: str, drop_keys: bool = True,
                     max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join of flights to observations on (date, site, hour bucket).

    A flight with no matching observation gets NULLs; a key present k times
    on the weather side gives k rows (that is what the row-conservation check
    reports).  Weather columns other than the keys get ``prefix``.  A NULL
    flight key never matches.  ``max_rows=None`` leaves the broadcast decision
    as already made on ``weather`` (see :func:`broadcast_if_small`).
    """
    renamed = {w: f"__{prefix}k{i}" for i, w in enumerate(weather_keys)}
    w = weather.select(*[F.col(c).alias(renamed[c]) if c in renamed else F.col(c).alias(prefix + c)
                         for c in weather.columns])
    if max_rows is not None:
        w = broadcast_if_small(w, max_rows)
    cond = [F.col(f) == F.col(renamed[k]) for f, k in zip(flight_keys, weather_keys)]
    out = flights.join(w, on=cond, how="left")
    if drop_keys:
        out = out.drop(*renamed.values())
    return out
