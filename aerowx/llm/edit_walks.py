"""Fingerprints of texts that stay alike when the texts are edited.

A walk goes over the characters of a text and shows one at every step.  At each
step a coin, shared by all texts and thrown for that step and character,
decides whether the walk moves on.  Where two texts differ, their walks drift
against each other until they show the same passage again and go on in step.
So the edits between two texts turn into steps at which the walks differ, and a
sample of the steps tells how many these are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate, groupby
from operator import getitem, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from aerowx.llm.common import stored
from aerowx.llm.components import connected_components
from aerowx.operators.joins import broadcast_if_small

#: Steps in a fingerprint, each shown by one hexadecimal digit.
SAMPLES = 128
#: The coins repeat after this many steps, and characters share coins with every 256th one.
PERIOD = 1 << 10
#: Characters that are walked in one go; bounds the memory that a very long text takes.
STRETCH = 1 << 16
#: Samples that two fingerprints must share to be compared, and the fingerprints of a band compared in one go.
BAND = 8
BUCKET = 2000


@cache
def _chance(seed: int = 7) -> tuple[list[list], np.ndarray, np.ndarray]:
    """What all walks share: the walk's states, the sampled steps, and digits for characters.

    There is a state for every step of the period.  It lists for each character
    the state in which the walk moves on from it, and ends with its own step.

    A sample stands for one step, whatever the length of the walk: of its steps,
    which lie ever farther apart, the last that the walk reaches.  That makes all
    steps equally likely, and walks of similar length mostly take the same one.
    """
    random = np.random.default_rng(seed)
    moves = random.random((2 * PERIOD, 256)) < 0.5
    moves[PERIOD:] = moves[:PERIOD]
    after = np.full(256, 2 * PERIOD)
    states: list[list] = [[] for _ in range(PERIOD)]
    for step in range(2 * PERIOD - 1, -1, -1):
        after = np.where(moves[step], step + 1, after)
        if step < PERIOD:
            states[step] += [*(states[i] for i in (after % PERIOD).tolist()), step]
    steps = [np.zeros(SAMPLES)]
    while steps[-1].min() < 1 << 50:
        steps.append(np.minimum(np.floor((steps[-1] + 1) / (1 - random.random(SAMPLES))), 1 << 60))
    return states, np.stack(steps).astype(np.int64), random.integers(0, 16, (SAMPLES, 256))


def walk_fingerprint(text: str) -> str:
    """The sampled steps of the walk over a whole text, followed by an end mark, as hexadecimal digits."""
    states, steps, digits = _chance()
    text += "\0"
    begin = 0
    shown = np.zeros(SAMPLES, np.int64)
    for start in range(0, len(text), STRETCH):
        part = text[start:start + STRETCH].encode("utf-32-le", "surrogatepass")
        codes = (np.frombuffer(part, np.uint32) & 255).astype(np.uint8)
        walk = accumulate(codes.tobytes(), getitem, initial=states[begin % PERIOD])
        phases = np.fromiter(map(itemgetter(256), walk), np.int64, len(codes) + 1)
        arrivals = begin + np.concatenate([[0], np.cumsum(np.diff(phases) % PERIOD)])
        # A sample whose latest step lies in this stretch shows the character there.
        latest = steps[(steps < arrivals[-1]).sum(axis=0) - 1, np.arange(SAMPLES)]
        here = np.flatnonzero(latest >= begin)
        shown[here] = codes[np.searchsorted(arrivals, latest[here], side="right") - 1]
        begin = int(arrivals[-1])
    return "".join(["0123456789abcdef"[d] for d in digits[np.arange(SAMPLES), shown].tolist()])


def text_fingerprint(text: Column) -> Column:
    """Fingerprint of every whole text; NULL counts as empty, and equal texts have equal fingerprints."""
    @F.arrow_udf("string")
    def walk(texts: pa.Array) -> pa.Array:
        return pa.array([walk_fingerprint(t.as_py() or "") for t in texts], pa.string())

    return walk(text)


def _agreeing(a: list[str], b: list[str]) -> np.ndarray:
    """How many digits each two fingerprints share."""
    first, second = (np.frombuffer("".join(x).encode(), np.uint8).reshape(-1, SAMPLES) for x in (a, b))
    return (first == second).sum(axis=1)


def likeness(a: Column, b: Column) -> Column:
    """Share of the sampled steps at which two fingerprints agree, 0 to 1; unrelated texts reach about 0.15."""
    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(_agreeing(a.to_pylist(), b.to_pylist()) / SAMPLES)

    return compare(a, b)


def near_texts(prints: DataFrame, least: float = 0.8, fingerprint: str = "fingerprint", key: str = "doc_id") -> DataFrame:
    """Groups texts whose fingerprints agree at ``least`` of all steps, directly or over others.

    Returns ``key`` and ``component_id``, the smallest key of the group, for
    every row of ``prints``.  Fingerprints are compared if they share a band of
    ``BAND`` successive samples, which 95 % do at a likeness of 0.8 and 99.99 %
    at 0.9.  Equal fingerprints are collapsed first.  A band shared by very many
    is dealt out as pairs of parts, of which each fits one task.  Rows with
    equal keys all stay, and an empty table gives no rows.
    """
    rows = prints.select(F.col(key).alias("row"), F.col(fingerprint).alias("print"))
    distinct = stored(rows.groupBy("print").agg(F.min("row").alias("id")), "walks")
    bands = distinct.select("id", F.posexplode(F.array(
        *[F.xxhash64(F.substring("print", at + 1, BAND)) for at in range(0, SAMPLES, BAND)])).alias("band", "part"))
    # Few bands are shared; as long as their list is small, the others need no shuffle to be dropped.
    sizes = broadcast_if_small(stored(bands.groupBy("band", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-bands"), 1_000_000)
    held = stored(bands.join(sizes, ["band", "part"]).join(distinct, "id"), "bands")

    parts = F.ceil(F.col("n") / (BUCKET / 2)).cast("int")
    side = F.when(F.col("n") > BUCKET, F.pmod(F.xxhash64("id"), parts)).otherwise(0).cast("int")
    # Part p meets every other part q once, in the bucket named by both.
    dealt = held.withColumn("other", F.explode(F.when(F.col("n") > BUCKET, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.lit(0)))))
    order = ["band", "part", "p", "q"]
    dealt = dealt.select("band", "part", F.least(side, "other").alias("p"), F.greatest(side, "other").alias("q"), "id", "print")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, bucket in groupby(rows, key=lambda row: row[:4]):
            ids, prints = zip(*(row[4:] for row in bucket))
            a, b = _links(prints, least)
            if len(a):
                ids = pa.array(ids, id_type)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["a", "b"])

    id_type = to_arrow_type(prints.schema[key].dataType)
    kind = prints.schema[key].dataType.simpleString()
    links = dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(link, f"a {kind}, b {kind}")
    roots = connected_components(links)
    found = distinct.join(roots, F.col("id") == F.col("node"), "left").select("print", F.coalesce("root", "id").alias("component_id"))
    return rows.join(found, "print").select(F.col("row").alias(key), "component_id")


def _links(prints: list[str], least: float) -> tuple[list[int], list[int]]:
    """Links that join all fingerprints that are alike enough, each to the first that its group has."""
    shown = np.frombuffer("".join(prints).encode(), np.uint8).reshape(-1, SAMPLES)
    group = np.arange(len(prints))
    for i in range(len(prints) - 1):
        near = np.flatnonzero((shown[i + 1:] == shown[i]).sum(axis=1) >= least * SAMPLES) + i + 1
        joined = np.unique(group[[i, *near]])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    other = np.flatnonzero(group != np.arange(len(prints)))
    return group[other].tolist(), other.tolist()
