"""Finds passages of test sets in training texts.

The test items form a BM25 inverted index, and every training passage is a
query.  Scores are shares of what an item scores against itself, so one
threshold fits items of any length.  Block-max WAND retrieves all items above
it, and each hit is verified by the overlap of its question and its answer.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from aerowx.llm.common import returning_memory, stored

WORD = re.compile(r"\w+")
#: Postings of a term that share one upper bound.
BLOCK = 32
#: Share of the threshold that an item's frequent terms may reach together without being followed.
FREQUENT = 0.7
#: Items in one index; more are searched for in several passes over the texts.
INDEXED = 20_000
#: Characters of items in one index, so that it stays small whatever the length of the items.
INDEXED_CHARS = 20_000_000


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def overlap(part: list[str], passage: list[str], shingle: int = 5) -> float:
    """Share of the shingles of ``part`` that occur in ``passage``; a shorter part is one shingle, an empty one counts as found."""
    if not part:
        return 1.0
    size = min(shingle, len(part))
    there = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)}
    wanted = {tuple(part[i:i + size]) for i in range(len(part) - size + 1)}
    return len(wanted & there) / len(wanted)


class Vocabulary(dict):
    """Term numbers; other words are -1."""

    def __missing__(self, word: str) -> int:
        return -1


class Cursor:
    """A term's place in its postings while one passage is evaluated."""

    def __init__(self, items: list[int], weights: list[float]) -> None:
        self.items, self.highest, self.at = items, max(weights), 0
        self.blocks = [max(weights[i:i + BLOCK]) for i in range(0, len(items), BLOCK)]

    def item(self) -> int:
        return self.items[self.at]

    def bound(self, item: int) -> tuple[float, int]:
        """Highest weight in the block where ``item`` would be, and the last item for which that holds."""
        at = bisect_left(self.items, item, self.at)
        if at == len(self.items):
            return 0.0, sys.maxsize
        block = at // BLOCK
        return self.blocks[block], self.items[min((block + 1) * BLOCK, len(self.items)) - 1]

    def advance(self, item: int) -> bool:
        """Moves to the first posting at or after ``item``; false if there is none."""
        self.at = bisect_left(self.items, item, self.at)
        return self.at < len(self.items)


class Statistics(NamedTuple):
    """What scores depend on besides the item itself: figures of all test items that have words."""

    items: int
    words: int
    holders: dict[str, int]  # items that have a word

    @classmethod
    def of(cls, texts: list[list[str]]) -> Statistics:
        return cls(len(texts), sum(map(len, texts)), Counter(w for t in texts for w in set(t)))


class ItemIndex:
    """BM25 postings of test items, as shares of each item's own score.

    An index of some of the items needs the statistics of all.
    """

    def __init__(self, items: list[tuple[int, str | None, str | None]], least: float = 0.6, k1: float = 1.2,
                 b: float = 0.75, statistics: Statistics | None = None) -> None:
        self.least = least
        self.items = [(i, q, a) for i, question, answer in items
                      if (q := words_of(question)) + (a := words_of(answer))]
        texts = [q + a for _, q, a in self.items]
        known = statistics or Statistics.of(texts)
        # A passage is cut for the item it is compared with, so that no other item has a say in it.
        self.span = np.array([1 << (len(t) - 1).bit_length() for t in texts], dtype=np.int64)
        self.terms = Vocabulary({w: n for n, w in enumerate(sorted({w for t in texts for w in t}))})
        holders = np.array([known.holders[w] for w in self.terms], dtype=np.int64)
        idf = np.log1p((known.items - holders + 0.5) / (holders + 0.5))
        mean = known.words / max(known.items, 1)
        term, item, weight = [], [], []
        for n, words in enumerate(texts):
            found, count = np.unique([self.terms[w] for w in words], return_counts=True)
            score = idf[found] * count * (k1 + 1) / (count + k1 * (1 - b + b * len(words) / mean))
            term.append(found)
            item.append(np.full(len(found), n))
            weight.append(score / score.sum())
        self.term, self.item, self.weight = [np.concatenate(x or [np.empty(0)]) for x in (term, item, weight)]
        self.term, self.item = self.term.astype(np.int64), self.item.astype(np.int64)
        order = np.lexsort((self.item, self.term))
        self.term, self.item, self.weight = self.term[order], self.item[order], self.weight[order]
        self.weight_in = [dict(zip(t.tolist(), w.tolist())) for t, w in zip(term, weight)]
        self.follow(np.ones(len(self.terms)))

    def follow(self, often: np.ndarray) -> None:
        """Chooses the postings to follow, given how often each term occurs in the texts at hand.

        An item's most frequent terms, as far as they stay well below the
        threshold together, cannot lift it alone.  Only its other, decisive
        terms keep their postings; what the frequent ones may add at most is
        ``rest``.
        The choice changes the work, never the result.
        """
        order = np.lexsort((-often[self.term], self.item))
        starts = np.searchsorted(self.item[order], np.arange(len(self.items)))
        total = np.cumsum(self.weight[order])
        total -= np.repeat((total - self.weight[order])[starts], np.diff([*starts, len(order)]))
        weak = np.zeros(len(order), dtype=bool)
        weak[order] = total < self.least * FREQUENT
        self.rest = np.bincount(self.item, weights=self.weight * weak, minlength=len(self.items))
        self.decisive = self.term[~weak], self.item[~weak], self.weight[~weak]
        self.held = np.bincount(self.decisive[0], minlength=len(self.terms))
        self.first = np.concatenate([[0], np.cumsum(self.held)])

    def retrieve(self, terms: set[int]) -> list[tuple[int, float]]:
        """All items that score at least ``least`` with a passage of these terms, by block-max WAND."""
        found, enough, most = [], self.least - 1e-9, self.rest.max()
        cursors = [Cursor(*(x[self.first[t]:self.first[t + 1]].tolist() for x in self.decisive[1:]))
                   for t in terms if self.held[t]]
        while cursors:
            cursors.sort(key=Cursor.item)
            reach, pivot = most, 0
            for pivot, cursor in enumerate(cursors):
                reach += cursor.highest
                if reach >= enough:
                    break
            else:
                break
            item = cursors[pivot].item()
            bounds = [c.bound(item) for c in cursors if c.item() <= item]
            if most + sum(x for x, _ in bounds) < enough:  # nor can any item up to the end of the nearest block
                ends = [end + 1 for _, end in bounds] + [c.item() for c in cursors if c.item() > item]
                target = min(ends)
            else:
                score = sum(w for t, w in self.weight_in[item].items() if t in terms)
                if score >= enough:
                    found.append((item, score))
                target = item + 1
            cursors = [c for c in cursors if c.advance(target)]
        return found

    def promising(self, numbers: np.ndarray, text_of: np.ndarray, place: np.ndarray) -> list[tuple[int, int, int]]:
        """Passages (text, window, span) whose decisive terms can lift some item of that span over the threshold.

        An item's span is its length, rounded up to a power of two.  Passages
        are two spans long and one begins at every span, so that every item fits
        into one.
        """
        term, item, weight = self.decisive
        at = np.flatnonzero((numbers >= 0) & (self.held[numbers] > 0))
        if not len(at):
            return []
        n = self.held[numbers[at]]
        posting = np.repeat(self.first[numbers[at]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        text, window = np.repeat(text_of[at], n), np.repeat(place[at], n) // self.span[item[posting]]
        windows = place.max() + 1
        passage = np.concatenate([text * windows + window, (text * windows + window - 1)[window > 0]])
        posting = np.concatenate([posting, posting[window > 0]])
        # Each term counts once for a passage and item.
        hit = np.unique(passage * len(term) + posting)
        passage, posting = hit // len(term), hit % len(term)
        group, back = np.unique(passage * len(self.items) + item[posting], return_inverse=True)
        reach = np.bincount(back, weights=weight[posting]) + self.rest[group % len(self.items)]
        good = group[reach >= self.least - 1e-9]
        passage, span = good // len(self.items), self.span[good % len(self.items)]
        return sorted(set(zip((passage // windows).tolist(), (passage % windows).tolist(), span.tolist())))

    def leaks(self, texts: list[str | None], agreed: float = 0.8) -> Iterator[tuple[int, int, float, float, float]]:
        """Text number, item id, score and overlap of question and answer, once for each text and item."""
        if not self.items:
            return
        words = [words_of(t) for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        numbers = np.fromiter(map(self.terms.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        text_of = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        best: dict[tuple[int, int], tuple[float, float, float]] = defaultdict(lambda: (0.0, 0.0, 0.0))
        self.follow(np.bincount(numbers[numbers >= 0], minlength=len(self.terms)))
        for text, window, span in self.promising(numbers, text_of, place):
            passage = words[text][window * span:(window + 2) * span]
            for item, score in self.retrieve({self.terms[w] for w in passage} - {-1}):
                if self.span[item] != span:
                    continue
                _, question, answer = self.items[item]
                shares = overlap(question, passage), overlap(answer, passage)
                if min(shares) >= agreed:
                    best[text, item] = max(best[text, item], (score, *shares))
        for (text, item), found in sorted(best.items()):
            yield text, self.items[item][0], *found


def part_statistics(items: DataFrame, part: Column, parts: int) -> Iterator[Statistics]:
    """For each part of the items the statistics of all, with the holders of the part's own words."""
    @F.pandas_udf("array<string>")
    def words(question: pd.Series, answer: pd.Series) -> pd.Series:
        return pd.Series([words_of(q) + words_of(a) for q, a in zip(question, answer)], dtype=object)

    texts = stored(items.select(part.alias("part"), words("question", "answer").alias("words")).where(F.size("words") > 0),
                   "item-words")
    total = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    held = texts.select("part", F.explode(F.array_distinct("words")).alias("word")).groupBy("part", "word").count()
    held = stored(held, "item-word-counts")
    holders = stored(held.groupBy("word").agg(F.sum("count").alias("holders")), "item-word-holders")
    for n in range(parts):
        yield Statistics(*total, dict(map(tuple, held.where(F.col("part") == n).join(holders, "word").select(
            "word", "holders").collect())))


def leaked_items(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id",
                 item_key: str = "item_id") -> DataFrame:
    """Every test item that a text holds: ``key``, ``item_key``, ``score``, ``question_overlap``, ``answer_overlap``.

    ``items`` has ``item_key``, ``question`` and ``answer``.  An item leaks if
    one passage scores at least 0.6 of what the item scores itself and holds
    0.8 of the five-word shingles of both its question and its answer.  An item
    with a NULL or empty part is judged by the other; one without words never
    leaks, and neither does a NULL or empty text.  Repeated rows are each
    reported; other columns are ignored.

    A passage is as long as the item asks for: two to four times its words.  So
    an item is judged the same whatever else is in the test set, but for scores
    close to the threshold, since the weight of a word follows from how many
    items have it.

    The index of up to ``INDEXED`` items goes to every executor.  Larger test
    sets are dealt out over several indexes, each with a pass of its own; scores
    do not depend on that.
    """
    schema = StructType().add("key", docs.schema[key].dataType).add("item", items.schema[item_key].dataType).add(
        "score", "double").add("question_overlap", "double").add("answer_overlap", "double")
    item_type = to_arrow_type(items.schema[item_key].dataType)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    size = items.agg(F.count(F.lit(1)).alias("items"), F.sum(F.coalesce(F.length("question"), F.lit(0)) + F.coalesce(
        F.length("answer"), F.lit(0))).alias("chars")).first()
    slices = max(-(-size.items // INDEXED), -(-(size.chars or 0) // INDEXED_CHARS), 1)
    slice_of = F.pmod(F.xxhash64(item_key, "question", "answer"), F.lit(slices))
    found = None
    for part, statistics in enumerate(part_statistics(items, slice_of, slices) if slices > 1 else [None]):
        some = items.where(slice_of == part).select(item_key, "question", "answer")
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex([tuple(r) for r in some.collect()], statistics=statistics))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    piece = batch.slice(start, 1000)
                    hits = list(index.value.leaks(piece.column(1).to_pylist()))
                    columns = list(zip(*hits)) or [[]] * 5
                    yield pa.RecordBatch.from_arrays(
                        [piece.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], item_type),
                         *(pa.array(c, pa.float64()) for c in columns[2:])],
                        names=["key", "item", "score", "question_overlap", "answer_overlap"])

        hits = rows.mapInArrow(returning_memory(search), schema)
        found = hits if found is None else found.union(hits)
    return found.withColumnsRenamed({"key": key, "item": item_key})


def split_items(items: DataFrame, text: str = "text", item_key: str = "item_id") -> DataFrame:
    """Items whose question and answer come as one text: the last of several sentences is the answer."""
    question, answer = (F.regexp_extract(text, r"(?s)^(.*[.!?])\s+(\S.*)$", n) for n in (1, 2))
    return items.select(item_key, F.when(question == "", F.col(text)).otherwise(question).alias("question"),
                        answer.alias("answer"))
