"""Phrases whose words stand together more often than chance would have it.

Phrases are mined shard by shard.  One that is frequent in the whole table is
frequent in proportion in at least one shard, so the shards' frequent phrases
together miss none.  Those candidates are then counted exactly over the table.
Which phrases are candidates is kept as a bit map of fixed size, so what every
task holds does not grow with the table; a chance match only has a phrase
counted that turns out to be rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerowx.llm.common import stored

#: A to Z are lower-cased; marks that end a piece become line breaks and tabs become blanks.
FOLD = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Bytes of text that are counted in one go.
CHUNK = 8 << 20
#: Phrases are told apart in the bit map by this many bits of their hash: 8 MB in all.
BITS = 26
#: Most shards that a corpus can be mined in.
SHARDS = 256
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of some texts: their codes in a vocabulary, hashes, and the piece each stands in."""

    def __init__(self, texts: list[bytes], language: str) -> None:
        flat = np.frombuffer(b"\n".join(texts).translate(FOLD), np.uint8)
        inside = np.concatenate([[False], (flat != 32) & (flat != 10), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(flat[inside[1:-1]])])
        coded = words.dictionary_encode()
        self.codes = coded.indices.to_numpy().astype(np.int64)
        self.vocabulary = coded.dictionary.to_pylist()
        seed = xxh64_intdigest(language) & 0xFFFFFFFF
        self.hashes = np.array([xxh64_intdigest(w, seed) for w in self.vocabulary], np.uint64)[self.codes]
        self.pieces = np.searchsorted(np.flatnonzero(flat == 10), starts)

    def phrases(self, longest: int, known: np.ndarray | None, known_length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, where phrases start and the hashes at all starts.

        A phrase counts only if its parts do and, up to ``known_length`` words, the bit map holds it.
        """
        hashes, good = self.hashes, np.ones(len(self.codes), bool)
        for length in range(1, longest + 1):
            if length > 1:
                hashes = hashes[:-1] * FACTOR + self.hashes[length - 1:]
                good = good[:-1] & good[1:] & (self.pieces[length - 1:] == self.pieces[:len(hashes)])
            if length <= known_length:
                at = hashes >> np.uint64(64 - BITS)
                good = good & ((known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1) == 1)
            yield length, np.flatnonzero(good), hashes


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of all texts, by language, some ``CHUNK`` bytes at a time."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held.setdefault(language, []).append(text.as_py())
            sizes[language] = sizes.get(language, 0) + len(held[language][-1])
            if sizes[language] >= CHUNK:
                sizes.pop(language)
                yield language, Words(held.pop(language), language)
    for language, texts in held.items():
        yield language, Words(texts, language)


def _counted(rows: DataFrame, longest: int, known: np.ndarray | None = None) -> DataFrame:
    """Exact counts ``a`` of all phrases up to ``longest`` words, or of those in the bit map ``known``."""
    shared = rows.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _chunks(batches):
            numbers = words.codes
            for length, starts, hashes in words.phrases(longest, shared.value, 0 if shared.value is None else longest):
                # Equal phrases get equal numbers: that of all words but the last, and the last word.
                exact = numbers[starts] if length == 1 else (
                    numbers[starts] * len(words.vocabulary) + words.codes[starts + length - 1])
                _, first, same, counts = np.unique(exact, return_index=True, return_inverse=True, return_counts=True)
                numbers = np.zeros(len(hashes), np.int64)
                numbers[starts] = same
                first = starts[first]
                texts = [b" ".join([words.vocabulary[c] for c in words.codes[i:i + length].tolist()]) for i in first.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(texts), pa.string()), pa.array(texts, pa.binary()), pa.array(np.full(len(texts), length, np.int32)),
                     pa.array(hashes[first].view(np.int64)), pa.array(counts.astype(np.int64))],
                    names=["lang", "phrase", "size", "hash", "a"])

    found = rows.mapInArrow(count, "lang string, phrase binary, size int, hash long, a long")
    return found.groupBy("lang", "phrase", "size").agg(F.min("hash").alias("hash"), F.sum("a").alias("a"))


def _mined(rows: DataFrame, shortest: int, longest: int, known: np.ndarray, support: int, shards: int) -> DataFrame:
    """``hash`` of every phrase that is frequent in some shard, given the bit map of all frequent shorter ones."""
    shared = rows.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for _, words in _chunks(batches):
            for length, starts, hashes in words.phrases(longest, shared.value, shortest - 1):
                if length >= shortest:
                    found, counts = np.unique(hashes[starts], return_counts=True)
                    # The bit map needs the leading bits alone, so the last ones can tell the shard.
                    found = found & ~np.uint64(SHARDS - 1) | np.uint64(shard)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], names=["hash", "a"])

    local = rows.mapInArrow(count, "hash long, a long").groupBy("hash").agg(F.sum("a").alias("a"))
    return local.where(F.col("a") >= -(-support // shards)).select("hash")


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """Bit map of the leading bits of all hashes; put together by Spark in blocks of 4 KB, at most 2^BITS bits."""
    at = F.shiftrightunsigned("hash", 64 - BITS)
    blocks = hashes.select(F.shiftright(at, 15).alias("block"), (at % 32768).alias("bit")).groupBy("block").agg(
        F.bitmap_construct_agg("bit").alias("bits")).collect()
    known = np.zeros((1 << BITS) // 8, np.uint8)
    for block, bits in blocks:
        known[block * 4096:(block + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return known


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, support: int = 100,
                 covered: int = 100, top: int = 2000, shards: int = 4) -> DataFrame:
    """The phrases of each language that are most frequent for the frequency of their parts.

    Texts are cut into pieces at ``.,;:!?`` and line breaks, and pieces into
    words at blanks and tabs; A to Z count as a to z.  Phrases of 2 to
    ``longest`` words that stand in pieces at least ``support`` times are
    scored by ``floor(1000 a n / (l r))``, where ``a``, ``l`` and ``r`` are the
    frequencies of the phrase and of its two parts and ``n`` counts all words;
    of all places to cut it, that with the lowest score is taken.  A phrase goes
    if a longer one that holds it has ``covered`` percent of its frequency.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score`` of the first ``top`` phrases per language; ties go to the greater
    ``a``, then to the smaller phrase.  NULL texts are empty and a NULL
    language is ``und``.  Repeated rows all count.  A table without frequent
    phrases gives no rows; other columns are ignored.
    """
    if not 0 < shards <= SHARDS:
        raise ValueError(f"shards must be 1 to {SHARDS}")
    rows = docs.where(F.length(text) > 0).select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    words = stored(_counted(rows, 1), "words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = words.where(F.col("a") >= support)
    known = _bit_map(words)
    known |= _bit_map(_mined(rows, 2, 2, known, support, shards))
    if longest > 2:
        known |= _bit_map(_mined(rows, 3, longest, known, support, shards))
    counts = stored(_counted(rows, longest, known).where(F.col("a") >= support).withColumn(
        "phrase", F.col("phrase").cast("string")), "phrases")

    found = counts.where("size > 1").select("lang", "phrase", "size", "a", F.split("phrase", " ").alias("words"))

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cut = F.col("cut")
    halves = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), cut).alias("left"), part(cut + 1, F.col("size") - cut).alias("right"))
    halves = halves.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"]).join(
        counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]).join(totals, "lang")
    score = F.expr("(1000 * cast(a as decimal(38, 0)) * n) div (cast(l as decimal(38, 0)) * r)")
    scored = halves.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"))

    inner = found.where("size > 2").select("lang", F.col("a").alias("longer"), "words", "size", F.explode(
        F.sequence(F.lit(2), F.col("size") - 1)).alias("length")).select("*", F.explode(F.sequence(
            F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("longer").alias("longer"))
    left = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return left.select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
