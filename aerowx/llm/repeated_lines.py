"""Removes blocks of lines that a text shares with an earlier one.

Documents that overlap are found through hashes of shared lines (short lines
count together with their neighbours), a suffix automaton finds all blocks that
two such documents have in common, and these go from the later one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from aerowx.llm.common import stored

#: Documents that may hold a rare run of lines.  Each of them is aligned with every earlier one that has it; of a more
#: common run's holders each is aligned with the earliest, so pairs stay in proportion to lines.
RARE = 6
#: Lines with words that are compared at once; longer documents are compared part by part.  Each part runs on into the
#: next by two such lines for every word that a block needs, so a block is found across the border too.
PART = 2000


def least_runs(words: list[int], least: int) -> set[tuple[int, int]]:
    """The shortest runs (start, end) with ``least`` words that begin or end at a line with words.

    In a common block of at least that many words, every line with words lies
    in such a run of the block.  So a document that is aligned with one earlier
    holder of each of its runs meets all that it shares with any of them.
    """
    runs, end, total = set(), 0, 0
    for start, n in enumerate(words):
        while total < least and end < len(words):
            total += words[end]
            end += 1
        if total < least:
            break
        if n:
            runs.add((start, end))
        total -= n
    start = total = 0
    for end, n in enumerate(words, 1):
        total += n
        while total - words[start] >= least:
            total -= words[start]
            start += 1
        if n and total >= least:
            runs.add((start, end))
    return runs


def common_blocks(later: list[int], earlier: list[int], words: list[int], least: int) -> list[tuple[int, int, int]]:
    """Blocks (first line, last line, first line in ``earlier``) of at least ``least`` words that both have.

    A suffix automaton of ``earlier`` gives for every line of ``later`` the
    longest common run that ends there, wherever it stands in ``earlier``.  So
    every common run lies in a block, and blocks may overlap.  The work grows
    with the number of lines, however often they are repeated.
    """
    follow: list[dict[int, int]] = [{}]  # per state: the next line's state
    shorter, longest, ends, state = [-1], [0], [-1], 0
    for i, line in enumerate(earlier):
        at, state = state, len(follow)
        follow.append({})
        shorter.append(0)
        longest.append(i + 1)
        ends.append(i)
        while at >= 0 and line not in follow[at]:
            follow[at][line] = state
            at = shorter[at]
        if at >= 0:
            known = follow[at][line]
            if longest[known] > longest[at] + 1:  # only its shorter runs end here too, so they get a state of their own
                whole, known = known, len(follow)
                follow.append(follow[whole].copy())
                shorter.append(shorter[whole])
                longest.append(longest[at] + 1)
                ends.append(ends[whole])
                shorter[whole] = known
                while at >= 0 and follow[at].get(line) == whole:
                    follow[at][line] = known
                    at = shorter[at]
            shorter[state] = known

    total = [0, *accumulate(words)]
    blocks, state, size = [], 0, 0
    for i, line in enumerate(later):
        while state and line not in follow[state]:
            state = shorter[state]
            size = longest[state]
        state = follow[state].get(line, 0)
        size = size + 1 if state else 0
        first = i + 1 - size
        if total[i + 1] - total[first] >= least:
            if blocks and blocks[-1][0] == first:  # the same run, one line longer
                blocks.pop()
            blocks.append((first, i, ends[state] + 1 - size))
    return blocks


def without_lines(text: str, blocks: list[dict]) -> tuple[str, int]:
    """The text without the lines of the blocks, and how many these are."""
    lines = text.split("\n")
    gone = bytearray(len(lines))
    for block in blocks:
        gone[block["first"]:block["last"] + 1] = b"\1" * (block["last"] + 1 - block["first"])
    return "\n".join(line for line, out in zip(lines, gone) if not out), sum(gone)


def _identity(key: str, text: str) -> Column:
    """Tells rows apart and orders them; rows with the same key and text count as one document."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("body"))


def shared_blocks(docs: DataFrame, text: str = "text", key: str = "doc_id", least_words: int = 10) -> DataFrame:
    """Blocks that go from each document: ``document`` and ``blocks`` (first and last line, the earlier key and line)."""
    lines = F.transform(F.split(text, "\n"), lambda x: F.trim(x))
    parts = docs.where(F.col(text).isNotNull()).select(
        _identity(key, text).alias("document"), F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(lines, lambda x: F.when(x == "", 0).otherwise(F.regexp_count(x, F.lit(r"\S+")))).alias("words"))
    worded = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i) > 0)
    parts = parts.dropDuplicates(["document"]).withColumn("worded", worded).where(F.size("worded") > 0)
    parts = parts.withColumn("nth", F.explode(F.sequence(F.lit(0), F.size("worded") - 1, F.lit(PART))))
    start = F.when(F.col("nth") == 0, 0).otherwise(F.get("worded", F.col("nth")))
    end = F.coalesce(F.get("worded", F.col("nth") + PART + 2 * least_words), F.size("lines"))
    parts = parts.withColumns({"start": start, "length": end - start}).select(
        F.struct("document", "start").alias("part"), F.slice("lines", F.col("start") + 1, F.col("length")).alias("lines"),
        F.slice("words", F.col("start") + 1, F.col("length")).alias("words"))
    parts = stored(parts, "lines")

    @F.pandas_udf("array<bigint>")
    def runs_of(lines: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([list({hash(tuple(x[a:b])) for a, b in least_runs(w.tolist(), least_words)})
                          for x, w in zip(map(list, lines), words)], dtype=object)

    held = parts.select("part", F.explode(runs_of("lines", "words")).alias("run"))
    holders = held.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min("part").alias("first")).where("n > 1")
    holders = stored(holders, "holders")  # so that the join is free to split a very common run
    shared = stored(held.join(holders, "run"), "shared-runs")
    rare = shared.where(F.col("n") <= RARE).select("run", "part")
    pairs = shared.where(F.col("n") > RARE).select("part", F.col("first").alias("earlier")).union(
        rare.join(rare.withColumnRenamed("part", "earlier"), "run").select("part", "earlier"))
    pairs = pairs.where(F.col("earlier.document") < F.col("part.document")).distinct()
    texts = parts.select(F.col("part").alias("earlier"), F.col("lines").alias("earlier_lines"))
    kind = docs.schema[key].dataType.simpleString()
    block = f"struct<first:int,last:int,key:{kind},line:int>"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, earlier, later_lines, words, earlier_lines = (
                batch.column(n).to_pylist() for n in ("part", "earlier", "lines", "words", "earlier_lines"))
            found = [[{"first": a + p["start"], "last": b + p["start"], "key": e["document"]["key"], "line": c + e["start"]}
                      for a, b, c in common_blocks(x, y, w, least_words)]
                     for p, e, x, w, y in zip(part, earlier, later_lines, words, earlier_lines)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("part").field("document"), pa.array(found, pa_block)], names=["document", "blocks"])

    pa_block = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("key", to_arrow_type(docs.schema[key].dataType)),
                                   ("line", pa.int32())]))
    aligned = pairs.join(parts, "part").join(texts, "earlier").select(
        "part", "earlier", "lines", "words", "earlier_lines").mapInArrow(
        align, f"document struct<key:{kind},body:bigint>, blocks array<{block}>")
    return aligned.where(F.size("blocks") > 0).groupBy("document").agg(F.flatten(F.collect_list("blocks")).alias("blocks"))


def drop_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", least_words: int = 10) -> DataFrame:
    """Deletes from every document the blocks of lines that an earlier one has too.

    Earlier is the smaller ``key``; among equal keys the text's hash decides,
    and rows with equal key and text count as one document.  A block is a run
    of lines, equal but for white space at their ends, with at least
    ``least_words`` words together.  A copy of an earlier document therefore
    ends up empty.

    Returns every row with its columns, ``text`` shortened, and two more:
    ``removed_lines`` and ``blocks`` (first and last line, counted from 0, with
    the key and line of the earlier document).  Columns of ``docs`` with those
    names are replaced.  NULL and empty texts stay as they are, and so does a
    text repeated within one document only.
    """
    docs = docs.drop("removed_lines", "blocks")
    found = shared_blocks(docs, text, key, least_words)
    rows = docs.select(F.struct("*").alias("row"), _identity(key, text).alias("identity"))
    joined = rows.join(found, F.col("identity") == F.col("document"), "left")

    @F.pandas_udf("text string, removed_lines int")
    def shorten(texts: pd.Series, blocks: pd.Series) -> pd.DataFrame:
        cut = [(t, 0) if b is None else without_lines(t, b) for t, b in zip(texts, blocks)]
        return pd.DataFrame(cut, columns=["text", "removed_lines"])

    cut = joined.withColumn("cut", shorten(F.when(F.col("blocks").isNotNull(), F.col("row")[text]), "blocks"))
    return cut.select(
        *[F.coalesce("cut.text", F.col("row")[c]).alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns],
        F.col("cut.removed_lines").alias("removed_lines"), "blocks")
