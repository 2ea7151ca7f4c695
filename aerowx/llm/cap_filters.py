"""Near-duplicate vectors found through spherical-cap filters.

A filter is a direction, and a vector passes it if the angle between them is
small enough.  Directions are products of short random codes: the first half
of the coordinates takes one code word, the second half another, so the few
filters that a vector passes are listed without trying all of them.  Vectors
that point almost the same way pass common filters; those are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.common import stored
from aerowx.llm.components import connected_components

#: Independent turns of the space, each with code words for both halves of the coordinates.  With these
#: settings 3 of 10,000 pairs of random 64-dimensional vectors at cosine 0.93 shared no filter.
TURNS = 6
WORDS = 64
#: How far into a filter's direction a vector must point, in standard deviations of a random vector.
CAP = 2.8
#: Vectors of one filter that are compared in one go.
BUCKET = 2000


class CapFilters:
    """Seeded filters for vectors of one dimension: a filter for every turn and pair of code words."""

    def __init__(self, dimension: int, turns: int = TURNS, words: int = WORDS, cap: float = CAP, seed: int = 11) -> None:
        random = np.random.default_rng(seed)
        half = (dimension + 1) // 2
        self.words, self.firsts, self.seconds = words, [], []
        for _ in range(turns):
            turn = np.linalg.qr(random.standard_normal((dimension, dimension)))[0]
            for codes, part in ((self.firsts, turn[:half]), (self.seconds, turn[half:])):
                code = random.standard_normal((words, len(part)))
                code /= np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-300)
                codes.append(code @ part)
        # A filter's direction is made of two unit code words, so it is longer than 1.
        self.least = cap * np.sqrt(2 / dimension)

    def passed(self, vector: np.ndarray) -> np.ndarray:
        """Numbers of all filters that a unit vector passes, ascending."""
        found = [np.empty(0, np.int64)]
        for turn, (first, second) in enumerate(zip(self.firsts, self.seconds)):
            first, second = first @ vector, second @ vector
            best = np.argsort(-second)
            # How many of the second half's words, best first, suffice beside each of the first half's.
            reach = np.searchsorted(-second[best], first - self.least, side="right")
            word = np.repeat(np.arange(self.words), reach)
            rank = np.arange(len(word)) - np.repeat(np.cumsum(reach) - reach, reach)
            found.append((turn * self.words + word) * self.words + best[rank])
        return np.sort(np.concatenate(found)).astype(np.int32)


def _list_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[int, CapFilters] = {}
    for batch in batches:
        lists = []
        for vector in batch.column("vector").to_pylist():
            vector = np.array(vector)
            filters = known.get(len(vector)) or known.setdefault(len(vector), CapFilters(len(vector)))
            lists.append(filters.passed(vector / np.linalg.norm(vector)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))],
                                         names=[*batch.schema.names, "filters"])


def _rows(lists: pa.ListArray) -> list[np.ndarray]:
    """A list column as one array per row."""
    ends = lists.offsets.to_numpy()
    values = lists.values.to_numpy(zero_copy_only=False)
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _links_in(rows: dict[str, list], own: int, apart: bool, least: float) -> pa.RecordBatch:
    """Links in the bucket of filter ``own``: ids, copies linked to each, smallest id that each reaches inside.

    A pair that also shares a smaller filter is counted there.  ``apart``
    leaves out pairs on the same side, for a bucket of two different parts.
    """
    ids, vectors = np.array(rows["id"]), np.array(rows["vector"], dtype=np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    close = (vectors @ vectors.T) / np.outer(norms, norms) >= least
    np.fill_diagonal(close, False)
    if apart:
        side = np.array(rows["side"])
        close &= side[:, None] != side[None, :]
    some = np.flatnonzero(close.any(axis=1))
    close, ids = close[np.ix_(some, some)], ids[some]
    if len(some):
        earlier = [rows["filters"][i][rows["filters"][i] < own] for i in some]
        column = {f: k for k, f in enumerate(np.unique(np.concatenate(earlier)).tolist())}
        shared = np.zeros((len(some), len(column)), dtype=np.float32)
        for i, filters in enumerate(earlier):
            shared[i, [column[f] for f in filters.tolist()]] = 1
        close &= shared @ shared.T == 0
    root, before = ids, None
    while len(some) and (before is None or (root != before).any()):
        before, root = root, np.minimum(root, np.where(close, root, ids.max()).min(axis=1))
    links = close @ np.array(rows["copies"], dtype=np.int64)[some]
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(links, pa.int64()), pa.array(root, pa.int64())],
                                      names=["id", "links", "root"])


def linked_vectors(vectors: DataFrame, least: float = 0.93, vector: str = "embedding", label: str = "label",
                   key: str = "vec_id") -> DataFrame:
    """Links vectors of equal ``label`` whose cosine is at least ``least``.

    Returns one row per row of ``vectors``: ``key``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest key reachable by links) and
    ``kept`` (the row is the smallest of its component).

    A vector that is NULL, empty, zero or holds a NULL or non-finite number
    links with nothing, and so does a vector without a label; vectors of
    different length never link.  Equal vectors are collapsed first and
    counted, so copies are not paired up.  A filter passed by more than
    ``BUCKET`` vectors is dealt out as pairs of parts, each of which fits one
    task.  A pair is missed only if no filter holds both.  An empty table gives
    no rows; other columns are ignored.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"),
                          F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.select("id", F.when(usable, F.col("label")).alias("label"), F.when(usable, F.col("vector")).alias("vector"))
    distinct = rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct, "vectors")
    schema = distinct.withColumn("filters", F.array(F.lit(0))).schema
    listed = stored(distinct.repartition("id").mapInArrow(_list_filters, schema), "filters")

    by = ["label", "size", "filter"]
    member = listed.withColumn("size", F.size("vector")).withColumn("filter", F.explode("filters"))
    sizes = member.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    member = member.join(sizes, by)
    parts = F.ceil(F.col("n") / (BUCKET / 2))
    side = F.pmod(F.xxhash64("id"), parts).cast("int")
    # Part p meets every other part q once, in the bucket named by both.
    meetings = F.when(F.col("n") <= BUCKET, F.array(F.struct(F.lit(0).alias("p"), F.lit(0).alias("q")))).otherwise(
        F.transform(F.sequence(F.lit(0), parts.cast("int") - 1),
                    lambda q: F.struct(F.least(side, q).alias("p"), F.greatest(side, q).alias("q"))))
    order, rest = [*by, "p", "q"], ["side", "id", "vector", "copies", "filters"]
    dealt = member.withColumn("side", side).withColumn("meeting", F.explode(meetings)).select(*by, "meeting.*", *rest)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, {n: [] for n in rest}
        for batch in batches:
            keys = [batch.column(n).dictionary_encode() for n in order]
            codes = np.stack([k.indices.to_numpy() for k in keys])
            starts = np.flatnonzero(np.concatenate([[True], (codes[:, 1:] != codes[:, :-1]).any(axis=0)]))
            columns = {n: _rows(batch.column(n)) if n in ("vector", "filters") else batch.column(n).to_numpy()
                       for n in rest}
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                bucket = tuple(k[int(start)].as_py() for k in keys) if start in (0, starts[-1]) else (int(start),)
                if bucket != current:
                    if len(held["id"]) > 1:
                        yield _links_in(held, held_filter, held_apart, least)
                    current, held = bucket, {n: [] for n in rest}
                    held_filter, p, q = (keys[i][int(start)].as_py() for i in (2, 3, 4))
                    held_apart = p != q
                for n in rest:
                    held[n].extend(columns[n][start:end])
        if len(held["id"]) > 1:
            yield _links_in(held, held_filter, held_apart, least)

    found = stored(dealt.repartition(*order).sortWithinPartitions(*order)
                   .mapInArrow(compare, "id long, links long, root long"), "linked")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    answered = distinct.join(links, "id", "left").join(roots, F.col("id") == F.col("node"), "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
    return rows.join(answered, ["label", "vector"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
