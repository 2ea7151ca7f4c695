"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes for each of 64 bits the majority over the hashes of all
word shingles, so texts that share most shingles differ in few bits.
Fingerprints are cut into two blocks more than the bits they may differ in;
two close ones then agree on at least two blocks, which is what they are
joined on before their distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from aerowx.llm.common import returning_memory, stored
from aerowx.llm.components import connected_components

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Shingles hashed before their bits are counted; bounds memory for very long texts.
BLOCK = 1 << 16
#: Fingerprints in one block value that are still compared pair by pair.
PAIRED = 64


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a whole text.

    A to Z are lower-cased; words are runs of anything but ASCII white space.
    Every shingle counts as often as it occurs.  A text with fewer words than
    a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    total, ones = max(len(words) - shingle + 1, 1), np.zeros(64, dtype=np.int64)
    for start in range(0, total, BLOCK):
        part = words[start:min(start + BLOCK, total) + shingle - 1]
        flat = b" ".join(part)
        begins, at = [], 0
        for word in part:
            begins.append(at)
            at += len(word) + 1
        ends = [*(b - 1 for b in begins[shingle:]), len(flat)] if len(part) >= shingle else [len(flat)]
        hashes = np.array([xxh64_intdigest(flat[a:b], seed) for a, b in zip(begins, ends)], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3,
                 seed: int = 42) -> DataFrame:
    """``key`` and ``fingerprint`` (64 bits as a signed long) of every whole text; NULL counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or b"", shingle, seed) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["key", "fingerprint"])

    schema = StructType().add("key", docs.schema[key].dataType).add("fingerprint", "long")
    return docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).mapInArrow(
        returning_memory(run), schema).withColumnRenamed("key", key)


def _mask(bits: Iterable[int]) -> int:
    """The given bits set, as a signed 64-bit number."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def close_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values at most ``distance`` bits apart.

    Fingerprints that agree on a pair of blocks are compared with each other.
    Where more than ``PAIRED`` agree, they are not paired up: each is listed
    under itself and under its neighbours half of ``distance`` away.  Two
    fingerprints within ``distance`` meet under one of those, and each links to
    the smallest it meets there, so the links stay linear in the number of
    fingerprints and join the same groups.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    blocks = distance + 2
    cuts = [range(64 * i // blocks, 64 * (i + 1) // blocks) for i in range(blocks)]
    masks = [_mask((*x, *y)) for x, y in combinations(cuts, 2)]
    keyed = prints.select("fingerprint").distinct().select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("cut", "block"))
    sizes = keyed.groupBy("cut", "block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keyed = stored(keyed.join(sizes, ["cut", "block"]), "blocks")

    few = keyed.where(F.col("n") <= PAIRED)
    other = few.select("cut", "block", F.col("fingerprint").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = few.select("cut", "block", F.col("fingerprint").alias("a")).join(other, ["cut", "block"]).where(
        (F.col("a") < F.col("b")) & (apart <= distance)).select("a", "b")

    many = keyed.where(F.col("n") > PAIRED)
    near = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(F.lit(_mask(bits))) for size in range(1, distance // 2 + 1)
                                           for bits in combinations(range(64), size)])
    # At most 65 distinct fingerprints (for distance 2) lie next to any one value.
    met = Window.partitionBy("meeting")
    stars = many.select("fingerprint").distinct().select("fingerprint", F.explode(near).alias("meeting")).select(
        F.col("fingerprint").alias("a"), F.min("fingerprint").over(met).alias("b")).where("a != b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or over others.

    Returns one row per row of ``docs``: ``key``, ``fingerprint`` and
    ``component_id``, the smallest key of the group.  Texts without words
    (NULL, empty or blank) have fingerprint 0 and form a group like any other.
    Equal fingerprints are collapsed first, so copies cost no comparisons.
    Rows with equal keys all stay; an empty table gives no rows; other columns
    are ignored.
    """
    prints = stored(fingerprints(docs, text, key, shingle), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_components(close_fingerprints(prints, distance))
    rooted = stored(groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "groups")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id")
