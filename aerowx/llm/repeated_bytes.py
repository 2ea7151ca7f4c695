"""Removes every byte that lies in a long string which also starts elsewhere.

A suffix array over all texts would answer this, but it cannot be held or
moved at scale.  It is built block by block instead, as far as this question
needs it:

1. A sample of positions covers all texts: any two equal strings hold a
   sampled position at the same offset, the property of a difference cover.
   The position is chosen by content, the least hash among the first bytes of
   a string, so one in a hundred is enough.
2. All strings that share a sampled position form a piece.  Pieces are ranked
   once over all texts, by their whole content and by the block that follows
   the sampled position.  Where a whole piece occurs twice, the rank settles
   all its strings at once, however long the repetition is.
3. Only pieces that share their block with others but differ as a whole are
   left.  Their strings are dealt into buckets by hash, and a task sorts one
   bucket at a time.

Strings are compared by 64-bit polynomial hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from aerowx.llm.common import stored

#: First bytes of a string among which its sampled position is chosen, a power of two.
REACH = 256
#: Bytes whose hash chooses the sampled position.
SEED_BYTES = 8
#: String starts of one text that are handled at once; bounds memory for very long texts.
SLICE = 4 << 20
#: Bytes of text handled together.
BATCH = 8 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.default_rng(17).integers(0, 1 << 64, 256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any parts of one text, from sums over its prefixes."""

    powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __init__(self, text: bytes) -> None:
        n = len(text)
        if len(self.powers[0]) <= n:
            for i, base in enumerate((_BASE, _INVERSE)):
                more = np.full(max(2 * n, 1 << 16), base, dtype=np.uint64)
                more[0] = 1
                Hashes.powers[i] = np.multiply.accumulate(more)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_VALUES[np.frombuffer(text, np.uint8)] * self.powers[0][:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.powers[1][start] + (end - start).astype(np.uint64))


def string_hashes(text: bytes, start: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes at ascending ``start`` positions."""
    found = [np.empty(0, np.uint64)]
    for low in range(0, len(text), SLICE):
        some = start[slice(*np.searchsorted(start, (low, low + SLICE)))] - low
        if len(some):
            found.append(Hashes(text[low:low + SLICE + length - 1]).of(some, some + length))
    return np.concatenate(found)


def pieces(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts (first, last) with one sampled position, the hash of each piece and of its block.

    A piece also ends where a slice of a very long text does.
    """
    found = [(np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2]
    for low in range(0, len(text) - length + 1, SLICE):
        first, last, whole, block = _pieces(text[low:low + SLICE + length - 1], length)
        found.append((first + low, last + low, whole, block))
    first, last, whole, block = map(np.concatenate, zip(*found))
    return first.astype(np.int32), last.astype(np.int32), whole, block


def _pieces(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    strings = len(text) - length + 1
    hashes = Hashes(text)
    at = np.arange(len(text) - SEED_BYTES + 1)
    least = (hashes.of(at, at + SEED_BYTES) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    span = 1
    while span < REACH:  # the least over twice as many positions, the leftmost of equals
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    sampled = (least[:strings] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], sampled[1:] != sampled[:-1]]))
    last = np.append(first[1:], strings) - 1
    sampled = sampled[first]
    whole = hashes.of(first, last + length) ^ _mix((sampled - first).astype(np.uint64))
    return first, last, whole, hashes.of(sampled, sampled + length - REACH + 1)


def _ranges(flags: np.ndarray, first: np.ndarray, last: np.ndarray) -> bytes:
    """Flagged runs as numbers: first, last, first, last, ..."""
    return np.stack([first[flags], last[flags]], axis=1).astype(np.int32).tobytes()


def _members(ranges: bytes) -> np.ndarray:
    """All numbers in runs written by ``_ranges``."""
    runs = np.frombuffer(ranges, np.int32).reshape(-1, 2).astype(np.int64)
    size = runs[:, 1] - runs[:, 0] + 1
    return np.repeat(runs[:, 0] - np.cumsum(size) + size, size) + np.arange(size.sum())


def _deal(uid: int, keys: np.ndarray, buckets: int) -> list[tuple[int, int, bytes, bytes]]:
    """The distinct keys of one batch and their counts, cut into buckets: rows of (bucket, uid, keys, counts)."""
    distinct, counts = np.unique(keys, return_counts=True)
    bucket = (distinct >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)
    start = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(distinct) else []
    return [(int(bucket[a]), uid, distinct[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes())
            for a, b in zip(start, [*start[1:], len(distinct)])]


DEALT = pa.schema([("bucket", pa.int32()), ("uid", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
COUNTED = pa.schema([("bucket", pa.int32()), ("uid", pa.int64()), ("totals", pa.binary()), ("first", pa.binary())])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(schema), schema.types)],
                                      schema=schema)


def _count_bucket(rows: list[tuple[int, int, bytes, bytes]]) -> pa.RecordBatch:
    """Sorts one bucket: how often each key occurs in all batches, and whether this batch is the first to have it."""
    keys = np.concatenate([np.frombuffer(r[2], np.uint64) for r in rows])
    counts = np.concatenate([np.frombuffer(r[3], np.uint32) for r in rows]).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    start = np.flatnonzero(np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]]))
    totals, first = np.empty(len(keys), np.uint32), np.zeros(len(keys), bool)
    sums = np.minimum(np.add.reduceat(counts[order], start), 0xFFFFFFFF)
    totals[order] = np.repeat(sums, np.diff([*start, len(keys)]))
    first[order[start]] = True
    ends = np.cumsum([len(r[2]) // 8 for r in rows])
    return _table([(r[0], r[1], totals[a:b].tobytes(), first[a:b].tobytes())
                   for r, a, b in zip(rows, [0, *ends], ends)], COUNTED)


def _count(dealt: DataFrame) -> DataFrame:
    """``uid`` and ``counted``: for the distinct keys of each batch, in order, their totals over all batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes, bytes]] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[0][0] != row[0]:
                    yield _count_bucket(held)
                    held = []
                held.append(row)
        if held:
            yield _count_bucket(held)

    counted = dealt.repartition("bucket").sortWithinPartitions("bucket", "uid").mapInArrow(run, from_arrow_schema(COUNTED))
    return counted.groupBy("uid").agg(F.array_sort(F.collect_list(F.struct("bucket", "totals", "first"))).alias("counted"))


def _totals(keys: np.ndarray, counted: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """Per key of a batch its total over all batches, and true where this one is the first of them."""
    _, where, back = np.unique(keys, return_index=True, return_inverse=True)
    totals = np.frombuffer(b"".join(c["totals"] for c in counted or []), np.uint32)
    first = np.zeros(len(keys), bool)
    first[where[np.frombuffer(b"".join(c["first"] for c in counted or []), bool)]] = True
    return totals[back], first


def repeated_strings(docs: DataFrame, length: int = 400, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Cuts from every text the bytes in strings of ``length`` bytes that also start anywhere else.

    Texts are UTF-8 bytes, strings never go from one text to the next, and a
    string may overlap its other occurrence in the same text.  Strings are
    judged on the input, not on what is left of it.

    Returns ``key``, ``n_bytes``, ``removed`` (maximal runs as first byte and
    the byte after the last) and ``kept`` (the remaining bytes) for every row.
    NULL counts as empty; texts shorter than ``length`` stay whole.  Repeated
    rows are copies like any other and lose all strings.  Other columns are
    ignored.
    """
    if length < REACH + SEED_BYTES:
        raise ValueError(f"length must be at least {REACH + SEED_BYTES}")
    spark = docs.sparkSession
    rows = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("body")).alias("id"),
                       F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    id_type = to_arrow_type(rows.schema["id"].dataType)
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    packed = pa.schema([("uid", pa.int64()), ("bytes", pa.int64()), ("ids", pa.list_(id_type)),
                        *((n, pa.binary()) for n in ("sizes", "first", "last", "whole", "block"))])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uid = TaskContext.get().partitionId() << 32
        ids, found, size = [], [], 0
        def pack() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*found)]
            return _table([(uid, size, ids, np.array([len(f[0]) for f in found], np.int32).tobytes(),
                            *(c.tobytes() for c in columns))], packed)
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = body.as_py()
                ids.append(name)
                found.append(pieces(body, length))
                size += len(body)
                if size >= BATCH:
                    yield pack()
                    uid, ids, found, size = uid + 1, [], [], 0
        if ids:
            yield pack()

    sampled = stored(rows.mapInArrow(sample, from_arrow_schema(packed)), "pieces")
    groups = max(-(-(sampled.agg(F.sum("bytes")).first()[0] or 0) // BATCH), 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uid, keys in zip(*(c.to_pylist() for c in batch.columns)):
                yield _table(_deal(uid, np.frombuffer(keys, np.uint64), buckets), DEALT)

    ranks = [_count(sampled.select("uid", name).mapInArrow(deal, from_arrow_schema(DEALT))).withColumnRenamed("counted", name + "s")
             for name in ("whole", "block")]
    known = sampled.join(ranks[0], "uid", "left").join(ranks[1], "uid", "left")
    notes = pa.schema([("id", id_type), ("sure", pa.binary()), ("open", pa.binary())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                sizes, first, last = (np.frombuffer(r[n], np.int32) for n in ("sizes", "first", "last"))
                whole, earliest = _totals(np.frombuffer(r["whole"], np.uint64), r["wholes"])
                block, _ = _totals(np.frombuffer(r["block"], np.uint64), r["blocks"])
                sure = whole > 1
                # One of equal pieces stands for them where others share their block.
                unsure = (block > whole) & (~sure | earliest)
                ends = np.cumsum(sizes)
                yield _table([(name, _ranges(sure[a:b], first[a:b], last[a:b]), _ranges(unsure[a:b], first[a:b], last[a:b]))
                              for name, a, b in zip(r["ids"], ends - sizes, ends) if sure[a:b].any() or unsure[a:b].any()], notes)

    group = F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group")
    judged = stored(known.mapInArrow(judge, from_arrow_schema(notes)).select(group, "id", "sure", "open"), "judged")
    texts = rows.select(group, "id", "text")

    def open_strings(texts: pa.Table, notes: pa.Table) -> tuple[dict, np.ndarray, list]:
        """Notes by document, hashes of the open strings of a group of texts, and the starts of those in each text."""
        by_id: dict[tuple, dict] = {}
        for n in notes.select(["id", "sure", "open"]).to_pylist():
            if n["id"] and (known := by_id.setdefault(tuple(n["id"].values()), n)) is not n:
                known["open"] += n["open"]  # a piece that stands for equal ones is open in one copy of a row only
        keys, places = [np.empty(0, np.uint64)], []
        for i in range(texts.num_rows):
            note = by_id.get(tuple(texts["id"][i].as_py().values()))
            if note and note["open"]:
                start = np.sort(_members(note["open"]))
                keys.append(string_hashes(texts["text"][i].as_py(), start, length))
                places.append((i, start))
        return by_id, np.concatenate(keys), places

    def deal_strings(key: tuple, texts: pa.Table, notes: pa.Table) -> pa.Table:
        _, keys, _ = open_strings(texts, notes)
        return pa.Table.from_batches([_table(_deal(key[0].as_py(), keys, buckets), DEALT)])

    strings = _count(texts.groupBy("group").cogroup(judged.groupBy("group")).applyInArrow(
        deal_strings, from_arrow_schema(DEALT)))
    told = judged.select("group", "id", "sure", "open", F.lit(None).alias("counted")).union(
        strings.select(F.col("uid").alias("group"), F.lit(None), F.lit(None), F.lit(None), "counted"))
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    cut = pa.schema([("id", id_type), ("n_bytes", pa.int64()), ("removed", run_type), ("kept", pa.binary())])

    def remove(texts: pa.Table, told: pa.Table) -> pa.Table:
        by_id, keys, places = open_strings(texts, told)
        counted = next((c for c in told["counted"].to_pylist() if c), None)
        totals, _ = _totals(keys, counted)
        starts, at = {}, 0
        for i, start in places:
            starts[i] = start[totals[at:at + len(start)] > 1]
            at += len(start)
        out = []
        for i in range(texts.num_rows):
            name, body = texts["id"][i].as_py(), texts["text"][i].as_py()
            note = by_id.get(tuple(name.values()))
            runs = []
            if note:
                start = np.union1d(_members(note["sure"]), starts.get(i, np.empty(0, np.int64)))
                gap = np.flatnonzero(np.diff(start) > length)
                runs = [(int(start[a]), int(start[b]) + length)
                        for a, b in zip([0, *(gap + 1)], [*gap, len(start) - 1])] if len(start) else []
            kept = b"".join(body[a:b] for a, b in zip([0, *(e for _, e in runs)], [*(s for s, _ in runs), len(body)]))
            out.append((name, len(body), [{"start": s, "end": e} for s, e in runs], kept))
        return pa.Table.from_batches([_table(out, cut)])

    return texts.groupBy("group").cogroup(told.groupBy("group")).applyInArrow(remove, from_arrow_schema(cut)).select(
        F.col("id.key").alias(key), "n_bytes", "removed", "kept")
