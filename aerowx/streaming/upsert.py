"""Keyed upserts of micro-batches into a partitioned Parquet table.

Each micro-batch replaces, key by key, the stored rows it carries.  Only the
partitions the batch touches are read and rewritten (dynamic partition
overwrite), so a late row costs a rewrite of its own partition, not of the table.
Replaying a batch after a failure writes the same result again, which is
what makes ``foreachBatch`` plus the stream checkpoint exactly-once here.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.session import reliable_checkpoint


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def latest_per_key(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key within a batch: a fixed pick among the batch's copies.

    ``min`` over a struct of the remaining columns is mergeable, so a key
    repeated in a third of the batch is reduced map-side.
    """
    rest = [c for c in batch.columns if c not in keys]
    if not rest:
        return batch.dropDuplicates(list(keys))
    return (batch.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("__r"))
            .select(*keys, *[F.col(f"__r.{c}").alias(c) for c in rest]))


def _matching(rows: DataFrame, others: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """A semi or anti join in which NULL equals NULL: rows without a date have a partition of their own."""
    others = others.select(*[F.col(c).alias(f"__{c}") for c in on])
    equal = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in on])
    return rows.join(others, equal, how)


def upsert_batch(batch: DataFrame, path: str, keys: Sequence[str], partition_col: str) -> None:
    """Merges ``batch`` into the table at ``path``: batch rows win over stored rows of the same key."""
    spark = batch.sparkSession
    incoming = latest_per_key(batch, keys)
    stored = _stored(spark, path)
    if stored is None:
        merged = incoming
    else:
        old = _matching(stored, incoming.select(partition_col).distinct(), [partition_col], "left_semi")
        kept = _matching(old, incoming.select(*keys), keys, "left_anti")
        merged = incoming.unionByName(kept.select(*incoming.columns))
        # Materialise before overwriting the partitions the merge has just read.
        merged = reliable_checkpoint(merged)
    # Rebalanced, so that a partition is written to few files however many tasks hold rows of it.
    (merged.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
