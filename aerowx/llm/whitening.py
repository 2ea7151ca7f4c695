"""Whitens vectors: turns them so that their components are uncorrelated and vary equally.

Numbers are rounded down to whole steps, so that all sums are exact.  The
products of every two dimensions are counted by bits: each dimension's whole
numbers are laid out as planes, one for every binary digit, with 64 vectors to
a machine word.  The set bits that two planes share, times their place values,
add up to the sum of products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.common import stored

#: Vectors whose planes are compared in one go.
BLOCK = 1 << 14


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with its column ``steps`` as a matrix, some ``BLOCK`` rows at most."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            yield part, part.column("steps").flatten().to_numpy().reshape(part.num_rows, -1)


def _products(vectors: DataFrame, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Exact sums of (x - low)(y - low) over all rows, for every two dimensions, as whole numbers of any size."""
    digits = [(int(high) - int(low)).bit_length() for low, high in zip(lows, highs)]
    owner = np.repeat(np.arange(len(digits)), digits)
    place = np.concatenate([np.arange(d) for d in digits]).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = np.zeros((len(owner), len(owner)), np.int64)
        for part, steps in _matrices(batches):
            planes = np.zeros((len(owner), -(-len(steps) // 64) * 64), np.uint8)
            planes[:, :len(steps)] = ((steps - lows).T[owner] >> place[:, None]) & 1
            planes = np.packbits(planes, axis=1).view(np.uint64)
            for i, plane in enumerate(planes):
                shared[i, i:] += np.bitwise_count(plane & planes[i:]).sum(axis=1, dtype=np.int64)
        first, second = np.nonzero(shared)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (owner[first], owner[second], place[first] + place[second], (first != second).astype(np.int64), shared[first, second])],
            names=["first", "second", "place", "apart", "bits"])

    totals = vectors.mapInArrow(count, "first long, second long, place long, apart long, bits long").groupBy(
        "first", "second", "place", "apart").agg(F.sum("bits").alias("bits")).collect()  # bounded by dimensions and digits
    sums = np.zeros((len(digits), len(digits)), object)
    for first, second, at, apart, bits in totals:
        sums[first, second] += bits << at
        if apart:  # two planes of one dimension meet twice in its square
            sums[second, first] += bits << at
    return sums


def whitened_vectors(vectors: DataFrame, components: int = 16, steps: int = 64, vector: str = "embedding",
                     key: str = "vec_id") -> DataFrame:
    """Whitened components of every vector, the most varied first.

    Entries count in whole steps of 1/``steps``, rounded down.  Mean and
    covariance are those of the distinct vectors, so copies have no weight.

    Returns a row per vector and component: ``key``, ``component`` (from 1),
    ``n`` (distinct vectors), ``deviation`` (squared distance from the mean in
    steps, times n squared: exact), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (by how much the covariance
    of the whitened distinct vectors differs from the identity at most).

    Vectors that are NULL or empty or hold a NULL or non-finite number are left
    out, and so are those of another length than most.  Directions in which
    the vectors do not vary are no components: a table of equal vectors gives
    no rows, like an empty one.  Rows with equal keys all stay; other columns
    are ignored.
    """
    spark = vectors.sparkSession
    entries = F.col(vector)
    usable = F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(entries) > 0)
    rows = stored(vectors.where(usable).select(
        F.col(key).alias("id"), F.transform(entries, lambda x: F.floor(x.cast("double") * steps)).alias("steps")), "steps")
    common = rows.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = f"id {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if common is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", key)
    rows = rows.where(F.size("steps") == common.length)
    distinct = stored(rows.select("steps").distinct(), "distinct")
    found = distinct.select(F.posexplode("steps").alias("at", "x")).groupBy("at").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("low"), F.max("x").alias("high"),
        F.sum(F.col("x").cast("decimal(20,0)")).alias("sum")).orderBy("at").collect()
    n = found[0].n
    lows, highs = (np.array([r[c] for r in found], np.int64) for c in ("low", "high"))
    sums = np.array([int(r["sum"]) - n * r.low for r in found], object)  # of x - low
    products = _products(distinct, lows, highs)
    # n^2 times the covariance: centred in whole numbers, so nothing cancels.
    centred = n * products - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(np.float64)
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > max(values.max(), 0) * len(values) * np.finfo(float).eps]
    turn, explained = directions[:, order] / np.sqrt(values[order]), values[order] / max(np.trace(covariance), 1e-300)
    # Whole numbers above 64 bits are computed with, if need be, as Python's own.
    reach = n * (int((highs - lows).max()) + 1)
    kind = np.int64 if len(lows) * reach * reach < 1 << 63 else object

    def whiten(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offset = (steps - lows).astype(kind) * n - sums.astype(kind)
        return (offset * offset).sum(axis=1), (offset / n).astype(np.float64) @ turn

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(order), len(order)))
        for _, steps in _matrices(batches):
            white = whiten(steps)[1]
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["cell", "total"])

    cells = distinct.mapInArrow(spread, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").collect()
    error = float(np.abs(np.array([c.total for c in cells]).reshape(len(order), -1) / n - np.eye(len(order))).max()) if cells else 0.0

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, steps in _matrices(batches):
            deviation, white = whiten(steps)
            times = len(order)
            row = pa.array(np.repeat(np.arange(len(steps)), times))
            yield pa.RecordBatch.from_arrays([
                part.column("id").take(row), pa.array(np.tile(np.arange(1, times + 1, dtype=np.int32), len(steps))),
                pa.array(np.full(len(row), n)), pa.array(deviation.tolist(), pa.decimal128(38, 0)).take(row), pa.array(white.ravel()),
                pa.array(np.tile(explained, len(steps))), pa.array(np.full(len(row), error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(lay_out, schema).withColumnRenamed("id", key)
