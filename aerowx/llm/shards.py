"""Contiguous shards of nearly equal bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.common import stored


def _with_totals_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the partition's number and, per row, the rows and bytes before it in the partition."""
    part = TaskContext.get().partitionId()
    rows_before = bytes_before = 0
    for batch in batches:
        size = batch.column("size").to_numpy(zero_copy_only=False)
        ends = np.cumsum(size) + bytes_before
        n = len(size)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(n, part, dtype=np.int32)),
             pa.array(np.arange(rows_before, rows_before + n, dtype=np.int64)), pa.array(ends - size)],
            names=[*batch.schema.names, "part", "rows_before", "bytes_before"])
        rows_before += n
        bytes_before = int(ends[-1]) if n else bytes_before


def contiguous_shards(docs: DataFrame, shards: int, order: Sequence[str] = ("doc_id",), text: str = "text",
                      row_bytes: int = 16) -> DataFrame:
    """Cuts the rows, in ``order``, into ``shards`` runs of nearly equal bytes.

    A row weighs the UTF-8 bytes of ``text`` plus ``row_bytes``.  Rows are
    range-partitioned on ``order``; every partition sums its own bytes, and
    the partitions' totals (one row per partition) give each its global
    offset, so no task sees all rows.  A row belongs to the shard in whose
    equal share of all bytes its middle lies, so a shard misses its share by
    no more than the size of the rows at its two ends.

    Returns the ``order`` columns with ``size``, ``text_crc32`` (unsigned),
    ``shard`` (0 to shards - 1) and ``slot`` (position in the shard, from 0).

    NULL texts weigh ``row_bytes`` and have the checksum of an empty text.
    NULL order values come first; rows with equal order values, repeated rows
    included, all keep a place of their own.  One row larger than a share
    leaves neighbouring shards empty.  An empty table gives no rows; other
    columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = stored(docs.select(
        F.struct(*order).alias("key"), (F.octet_length(body) + row_bytes).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.monotonically_increasing_id().alias("row")), "shard-sizes")
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = rows.repartitionByRange(parts, "key", "row").sortWithinPartitions("key", "row")
    schema = rows.withColumns({"part": F.lit(0), "rows_before": F.lit(0).cast("long"),
                               "bytes_before": F.lit(0).cast("long")}).schema
    placed = stored(ordered.mapInArrow(_with_totals_before, schema), "shard-places")

    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("part_bytes"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_rows"),
        F.sum("bytes").over(everything).alias("all_bytes"))
    middle = F.col("part_bytes") + F.col("bytes_before") + F.col("size") / 2
    cut = placed.join(F.broadcast(offsets), "part").select(
        "key", "size", "text_crc32", (F.col("part_rows") + F.col("rows_before")).alias("position"),
        F.least(F.floor(middle / F.col("all_bytes") * shards), F.lit(shards - 1)).cast("int").alias("shard"))
    # One row per shard.
    starts = cut.groupBy("shard").agg(F.min("position").alias("first"))
    return cut.join(F.broadcast(starts), "shard").select(
        "key.*", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))
