"""Encoding and decoding of texts with merge-type SentencePiece vocabularies.

A text becomes symbols, one per character, and an agenda holds every adjacent
pair whose join is a piece of the vocabulary.  The pair with the best score is
joined first, the leftmost one of equals, until no pair is left.  No piece
holds a space after another character, so a text is cut before every run of
spaces, and each distinct segment is encoded once and remembered.  Agendas of
short segments are rows of one matrix and advance together; a long segment has
a heap of its own.  Every new segment is compared with what the sentencepiece
library makes of it, a batch at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from aerowx.llm.common import kept_by_worker, returning_memory

SPACE = "▁"
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Segments remembered by a worker before it starts afresh.
REMEMBERED = 200_000
#: Characters of the longest segments in the agenda matrices, narrowest matrix first.
WIDTHS = (8, 12, 20, 32)
NO_PAIR = -np.inf


class Numbering(dict):
    """Numbers what is looked up: a new key gets the next number."""

    def __missing__(self, key: str | None) -> int:
        number = self[key] = len(self)
        return number


class PairTable:
    """The piece that two adjacent symbols join to, for arrays of symbols at once."""

    BITS = 20

    def __init__(self, joins: dict[int, int]) -> None:
        keys = np.fromiter(joins.keys(), np.int64, len(joins))
        values = np.fromiter(joins.values(), np.int32, len(joins))
        self.keys = np.full(1 << self.BITS, -1, dtype=np.int64)
        self.values = np.full(1 << self.BITS, -1, dtype=np.int32)
        slot = self._slot(keys)
        self.keys[slot], self.values[slot] = keys, values
        spare = self.keys[slot] != keys  # their slot holds another pair
        self.crowded = np.zeros(1 << self.BITS, dtype=bool)
        self.crowded[slot[spare]] = True
        order = np.argsort(keys[spare])
        self.spare_keys, self.spare_values = keys[spare][order], values[spare][order]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The joined piece of each pair, -1 where there is none."""
        slot = self._slot(keys)
        same = self.keys[slot] == keys
        found = np.where(same, self.values[slot], -1)
        again = np.flatnonzero(~same & self.crowded[slot])
        if len(again):
            at = np.minimum(np.searchsorted(self.spare_keys, keys[again]), len(self.spare_keys) - 1)
            found[again] = np.where(self.spare_keys[at] == keys[again], self.spare_values[at], -1)
        return found


class PieceEncoder:
    """Encodes with a model's pieces and scores; ``library`` is the sentencepiece processor of the same model."""

    def __init__(self, model_file: str) -> None:
        self.library = lib = SentencePieceProcessor(model_file=model_file)
        self.size = size = lib.get_piece_size()
        plain = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        if any(map(lib.is_unused, plain)):
            raise ValueError("the vocabulary has unused pieces, which this encoder does not split")
        self.ids = {lib.id_to_piece(i): i for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that go beyond a word")
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {lib.id_to_piece(i): i for i in range(size) if lib.is_byte(i)}
        self._lay_out()
        self._forget()

    def _lay_out(self) -> None:
        """Arrays for the agenda matrices: symbols of characters, joins of pairs, scores of pieces."""
        symbols = dict(self.ids)
        for char in {c for piece in self.ids for c in piece}:
            symbols.setdefault(char, len(self.ids) + self.size + len(symbols))
        self.base = max(symbols.values()) + 2
        self.symbol_of_char = np.full(0x110000, self.base - 1, dtype=np.int64)  # that one joins with nothing
        for text, number in symbols.items():
            if len(text) == 1:
                self.symbol_of_char[ord(text)] = number
        self.pairs = PairTable({symbols[p[:k]] * self.base + symbols[p[k:]]: i for p, i in self.ids.items()
                                for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols})
        self.score_of_id = np.full(self.size + 1, NO_PAIR)  # the last one is for "no piece", -1
        for piece, i in self.ids.items():
            self.score_of_id[i] = self.scores[piece]

    def _forget(self) -> None:
        self.numbers = Numbering({None: 0})  # None stands for the end of a text
        self.flat = np.array([self.library.eos_id()], dtype=np.int32)
        self.starts, self.lengths = np.array([0]), np.array([1])

    def merge(self, segment: str) -> list[int]:
        """Ids of one segment of any length, by a heap of adjacent pairs."""
        symbols, scores = list(segment), self.scores
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            score = scores.get(symbols[i] + symbols[i + 1])
            if score is not None:
                agenda.append((-score, i, i + 1, 2))
        heapify(agenda)
        while agenda:
            _, left, right, size = heappop(agenda)
            a, b = symbols[left], symbols[right]
            if not a or not b or len(a) + len(b) != size:
                continue  # one of them has been joined with another symbol meanwhile
            joined = symbols[left] = a + b
            symbols[right] = ""
            following, preceding = after[right], before[left]
            after[left] = following
            if following < n:
                before[following] = left
                score = scores.get(joined + symbols[following])
                if score is not None:
                    heappush(agenda, (-score, left, following, size + len(symbols[following])))
            if preceding >= 0:
                score = scores.get(symbols[preceding] + joined)
                if score is not None:
                    heappush(agenda, (-score, preceding, left, size + len(symbols[preceding])))
        found: list[int] = []
        for symbol in filter(None, symbols):
            known = self.ids.get(symbol)
            found += self._unknown(symbol) if known is None else [known]
        return found

    def merge_all(self, segments: list[str], width: int) -> list[list[int]]:
        """Ids of segments of at most ``width`` characters; every row of the matrices is one agenda."""
        n = len(segments)
        chars = np.frombuffer("".join(s.ljust(width, "\0") for s in segments).encode("utf-32-le"), dtype=np.uint32)
        symbol = self.symbol_of_char[chars].reshape(n, width)
        sizes = np.fromiter(map(len, segments), np.int64, n)
        column = np.arange(width)
        symbol[column >= sizes[:, None]] = self.base - 1
        pad = np.full((n, 1), self.base - 1)
        symbol = np.hstack([symbol, pad])  # the last column ends every row and joins with nothing
        alive = np.hstack([column < sizes[:, None], np.zeros((n, 1), dtype=bool)])
        joined = np.full((n, width), -1)
        joined[:] = self.pairs.find((symbol[:, :-1] * self.base + symbol[:, 1:]).ravel()).reshape(n, width)
        score = self.score_of_id[joined]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        rows = np.arange(n)
        while len(rows):
            left = score[rows].argmax(axis=1)  # the first of equals
            go = score[rows, left] > NO_PAIR
            rows, left = rows[go], left[go]
            right = after[rows, left]
            symbol[rows, left] = joined[rows, left]
            alive[rows, right] = False
            following, preceding = after[rows, right], before[rows, left]
            after[rows, left], before[rows, following] = following, left
            score[rows, np.minimum(right, width - 1)] = NO_PAIR
            piece = self.pairs.find(symbol[rows, left] * self.base + symbol[rows, following])
            joined[rows, left], score[rows, left] = piece, self.score_of_id[piece]
            has = preceding >= 0
            r, p, at = rows[has], preceding[has], left[has]
            piece = self.pairs.find(symbol[r, p] * self.base + symbol[r, at])
            joined[r, p], score[r, p] = piece, self.score_of_id[piece]
        kept = symbol[alive].tolist()
        ends = np.cumsum(alive.sum(axis=1)).tolist()
        found = [kept[a:b] for a, b in zip([0, *ends], ends)]
        for i in np.unique(np.nonzero(alive & (symbol >= self.size))[0]).tolist():  # characters that are no pieces
            places = np.flatnonzero(alive[i]).tolist()
            found[i] = [x for at, piece in zip(places, found[i])
                        for x in ([piece] if piece < self.size else self._unknown(segments[i][at]))]
        return found

    def _unknown(self, symbol: str) -> list[int]:
        """A character outside the vocabulary: its bytes, or the unknown id where the model has no byte pieces."""
        if self.bytes:
            return [self.bytes[f"<0x{b:02X}>"] for b in symbol.encode()]
        return [self.library.unk_id()]

    def _learn(self, new: list[str]) -> None:
        """Encodes new segments and appends them to what is remembered, in this order.

        Raises ``ValueError`` if the library encodes one otherwise.
        """
        found: list[list[int]] = [[]] * len(new)
        narrower = 0
        for width in WIDTHS:
            at = [i for i, s in enumerate(new) if narrower < len(s) <= width]
            narrower = width
            for start in range(0, len(at), 20_000):
                some = at[start:start + 20_000]
                for i, ids in zip(some, self.merge_all([new[i] for i in some], width)):
                    found[i] = ids
        for i, segment in enumerate(new):
            if len(segment) > WIDTHS[-1]:
                found[i] = self.merge(segment)
        # The library puts a space in front of what it encodes, but not of nothing.
        for segment, ids, own in zip(new, self.library.encode([s[1:] for s in new], num_threads=1), found):
            if own != ids and segment != SPACE:
                raise ValueError(f"the library encodes {segment!r} as {ids}, not {own}")
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.int32, lengths.sum())])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts one after another, each with the end id, and where each text ends."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        cut = [self.segments(t) for t in texts]
        known = len(self.numbers)
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cut)), np.int64, sum(map(len, cut)))
        if len(self.numbers) > known:
            self._learn([SPACE + s for s in list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1]])
        lengths = self.lengths[number]
        ends = np.cumsum(lengths)
        ids = self.flat[np.repeat(self.starts[number] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, ends[np.cumsum([len(s) for s in cut]) - 1] if len(cut) else ends

    @staticmethod
    def segments(text: str) -> list[str | None]:
        """A text cut before each run of spaces, every segment without its first space, then None.

        The model puts a space in front of every text that is not empty.
        """
        if not text:
            return [None]
        if "  " in text or SPACE in text or text[0] == " ":
            return [*(s[1:] for s in SEGMENT.findall(SPACE + text.replace(" ", SPACE))), None]
        return [*text.split(" "), None]


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Piece ids of every whole text and the text that the library decodes from them.

    Returns ``key``, ``ids`` (with the end id) and ``decoded``.  A NULL text
    counts as empty, which gives the end id alone.  Texts are encoded as they
    are: runs of spaces, line ends and characters outside the vocabulary
    survive the round trip; only U+2581, which stands for a space in the
    vocabulary, comes back as one.  Repeated rows are all answered; other
    columns are ignored.

    The model file is handed to the executors by Spark, so it need not lie on
    them.
    """
    context = docs.sparkSession.sparkContext
    context.addFile(model_file)
    name = model_file.rstrip("/").rpartition("/")[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept, so that segments are remembered from task to task.
        encoder = kept_by_worker(name, lambda: PieceEncoder(SparkFiles.get(name)))
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids, ends = encoder.encode(part.column(1).to_pylist())
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0),
                     pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)).astype(np.int32)), pa.array(ids)),
                     pa.array([encoder.library.decode(ids[a:b].tolist()) for a, b in zip(starts, ends)], pa.string())],
                    names=["key", "ids", "decoded"])

    schema = StructType().add("key", docs.schema[key].dataType).add("ids", ArrayType(IntegerType())).add("decoded", "string")
    return docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).mapInArrow(
        returning_memory(run, keeps=name), schema).withColumnRenamed("key", key)
