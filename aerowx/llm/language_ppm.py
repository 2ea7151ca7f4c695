"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts up to three bytes long.  A byte
costs the bits that the longest context holding it would spend on it; a
context that has not seen the byte first pays an escape, and the next shorter
one leaves out what the longer one has seen.  The counts are frozen after
learning, so the cost of a byte depends on it and the three bytes before it
only, and whole texts are priced by table look-ups.  The language that codes a
text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerowx.llm.common import returning_memory

ORDER = 3
#: Put before every text, so that its first bytes have contexts too.
START = b"\n" * ORDER
UNDETERMINED = "und"
#: Texts priced together.
TEXTS = 500
#: Bytes priced at once; bounds memory for very long texts.
BLOCK = 1 << 20


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each byte together with the three before it, and where each text ends among them."""
    data = np.frombuffer(b"".join(x for t in texts for x in (START, t)), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if not len(ends) or not ends[-1]:
        return np.empty(0, np.uint32), ends
    wide = data.astype(np.uint32)
    all_grams = (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]
    keep = np.ones(len(all_grams), dtype=bool)
    for k in range(ORDER):  # those that end inside the start of the next text
        at = ends[:-1] + ORDER * np.arange(len(ends) - 1) + k
        keep[at[at < len(keep)]] = False
    return all_grams[keep], ends


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted key in sorted ``keys``, -1 where missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class ContextTree:
    """Frozen counts of one language: for every order the symbols seen after each context."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.symbols, self.contexts = [], []
        for order in range(ORDER + 1):
            mask = np.uint64((1 << 8 * (order + 1)) - 1)
            key, at = np.unique(keys.astype(np.uint64) & mask, return_inverse=True)
            count = np.bincount(at, weights=counts, minlength=len(key))
            context, first = np.unique(key >> np.uint64(8), return_index=True)
            total, distinct = np.add.reduceat(count, first), np.diff([*first, len(key)]).astype(float)
            self.symbols.append((key, count))
            self.contexts.append([context, total, distinct])
            if order:  # what is left of the next shorter context without the symbols seen here
                shorter_key, shorter_count = self.symbols[order - 1]
                seen = shorter_count[_find(shorter_key, key & np.uint64((1 << 8 * order) - 1))]
                up = _find(self.contexts[order - 1][0], context & np.uint64((1 << 8 * (order - 1)) - 1))
                rest_total = self.contexts[order - 1][1][up] - np.add.reduceat(seen, first)
                rest_distinct = self.contexts[order - 1][2][up] - distinct
            else:
                rest_total, rest_distinct = np.zeros(len(context)), 256 - distinct
            self.contexts[-1] += [rest_total, rest_distinct]

    def bits(self, wanted: np.ndarray) -> np.ndarray:
        """Exact code length of the last byte of each gram after its other bytes."""
        wanted = wanted.astype(np.uint64)
        cost, todo = np.zeros(len(wanted)), np.arange(len(wanted))
        total, distinct = np.full(len(wanted), -1.0), np.full(len(wanted), -1.0)
        for order in range(ORDER, -1, -1):
            context, all_total, all_distinct, rest_total, rest_distinct = self.contexts[order]
            gram = wanted[todo] & np.uint64((1 << 8 * (order + 1)) - 1)
            node = _find(context, gram >> np.uint64(8))
            known = node >= 0
            fresh = known & (total[todo] < 0)
            total[todo[fresh]], distinct[todo[fresh]] = all_total[node[fresh]], all_distinct[node[fresh]]
            key, count = self.symbols[order]
            at = _find(key, gram)
            mass = total[todo] + distinct[todo]
            hit = at >= 0
            cost[todo[hit]] += np.log2(mass[hit] / count[at[hit]])
            escape = known & ~hit & (mass > 0)
            cost[todo[escape]] += np.log2(mass[escape] / distinct[todo[escape]])
            below = known & ~hit
            total[todo[below]], distinct[todo[below]] = rest_total[node[below]], rest_distinct[node[below]]
            todo = todo[~hit]
        cost[todo] += np.log2(np.maximum(np.where(distinct[todo] < 0, 256, distinct[todo]), 1))
        return cost


class LanguageModel:
    """Context trees of all languages, with the costs of the grams they have seen laid out for quick look-up."""

    SLOTS = 21

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        self.languages = sorted(counts)
        self.trees = [ContextTree(*counts[x]) for x in self.languages]
        self.keys = np.unique(np.concatenate([counts[x][0] for x in self.languages])).astype(np.uint32)
        self.costs = self._exact(self.keys)
        self.slot = np.zeros(1 << self.SLOTS, dtype=np.int32)
        self.slot[self._hash(self.keys)] = np.arange(len(self.keys), dtype=np.int32)

    def _hash(self, wanted: np.ndarray) -> np.ndarray:
        return (wanted * np.uint32(2654435761)) >> np.uint32(32 - self.SLOTS)

    def _exact(self, wanted: np.ndarray) -> np.ndarray:
        return np.stack([tree.bits(wanted) for tree in self.trees], axis=1)

    def costs_of(self, wanted: np.ndarray) -> np.ndarray:
        at = self.slot[self._hash(wanted)]
        cost = self.costs[at]
        other = np.flatnonzero(self.keys[at] != wanted)  # never seen, or its slot is taken
        if len(other):
            distinct, back = np.unique(wanted[other], return_inverse=True)
            cost[other] = self._exact(distinct)[back]
        return cost

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length of every text in every language."""
        out = np.zeros((len(texts), len(self.languages)))
        codes, ends = grams(texts)
        text_of_end = np.asarray(ends)
        for start in range(0, len(codes), BLOCK):
            cost = self.costs_of(codes[start:start + BLOCK])
            first = np.searchsorted(text_of_end, start, side="right")
            last = np.searchsorted(text_of_end, start + len(cost) - 1, side="right")
            rows = np.arange(first, last + 1)
            rows = rows[np.diff(np.concatenate([[0], text_of_end]))[rows] > 0]
            begins = np.maximum(np.concatenate([[0], text_of_end])[rows] - start, 0)
            out[rows] += np.add.reduceat(cost, begins, axis=0)
        return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, languages = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist())
        for language in np.unique(languages):
            keys, n = np.unique(grams([texts[i] for i in np.flatnonzero(languages == language)])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([str(language)] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n)],
                names=["lang", "gram", "n"])


def fit_languages(examples: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  rows_per_language: int = 1500) -> LanguageModel | None:
    """Learns from about ``rows_per_language`` whole texts of every language, chosen by a hash of ``key``.

    The counts that reach the driver are bounded by that sample: one row per
    language and distinct four bytes.  Rows whose text or language is NULL are
    ignored; without any other row there is no model.
    """
    rows = examples.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.lower(text).cast("binary").alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key"))
    sizes = rows.groupBy("lang").count().collect()
    if not sizes:
        return None
    shares = F.create_map(*[F.lit(x) for name, n in sizes for x in (name, rows_per_language / n)])
    chance = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(chance < shares[F.col("lang")])
    found = (sample.select("text", "lang").mapInArrow(returning_memory(_count_grams), "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    counts = {str(name): (g["gram"].to_numpy(), g["n"].to_numpy().astype(float)) for name, g in found.groupby("lang")}
    return LanguageModel(counts) if counts else None


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The language of every whole text: ``key``, ``lang_pred`` and ``score``.

    ``score`` is the probability of the language if all were equally likely
    beforehand.  A text that is NULL or has no letter is ``und`` with score 0,
    and so is every text without a model.  Ties go to the name that sorts
    first.  Repeated rows are all answered; other columns are ignored.
    """
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select(key, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array(known.languages, dtype=object)
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            bits = known.bits(texts)
            best = bits.argmin(axis=1)
            odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(1 / odds), batch.column(2)],
                names=["key", "lang_pred", "score", "lettered"])

    schema = StructType().add("key", docs.schema[key].dataType).add("lang_pred", "string").add("score", "double").add(
        "lettered", "boolean")
    found = docs.select(F.col(key).alias("key"), F.lower(text).cast("binary").alias("text"), lettered.alias("lettered"))
    return found.mapInArrow(returning_memory(predict), schema).select(
        F.col("key").alias(key),
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
