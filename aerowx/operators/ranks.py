"""Exact quantiles in bounded memory, by narrowing the range that holds each wanted rank.

``percentile`` keeps every distinct value of a column, which a column of
measured doubles outgrows.  Here each pass sketches the values inside the range
still in question and counts exactly how many lie on either side of two pivots
around the wanted rank.  A pass leaves about one value in four hundred, so three
or four passes settle a trillion rows, and later ones read only the row groups
that overlap a range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Equally spaced pivots taken from a sketch, and the sketch's accuracy, ten times finer than their distance.
PIVOTS = 2000
ACCURACY = 10 * PIVOTS
#: The pivots' shares as one text, since thousands of literals would slow down planning.
SHARES = ",".join(str(i / PIVOTS) for i in range(PIVOTS + 1))


@dataclass
class _Search:
    """The search for the value of one rank (from 0) in the open range between ``low`` and ``high``; None is unbounded."""

    column: str
    rank: int
    inside: int
    pivots: list[float]
    low: float | None = None
    high: float | None = None
    before: int = 0  # rows at or below ``low``
    margin: int = field(default=2)
    value: float | None = None

    def around(self) -> tuple[float, float]:
        """Two pivots between which the rank should lie."""
        at = math.floor((self.rank - self.before) / self.inside * PIVOTS)
        return self.pivots[max(at - self.margin, 0)], self.pivots[min(at + 1 + self.margin, PIVOTS)]

    def narrow(self, low: float, high: float, less: int, at_low: int, between: int, at_high: int, pivots: list[float]) -> None:
        """Takes in how many values of the range are below ``low``, equal to it, between the two, and equal to ``high``."""
        place = self.rank - self.before - less
        if place < 0 or place >= at_low + between + at_high:
            self.margin *= 4  # the sketch was off: look further around
        elif place < at_low:
            self.value = low
        elif place >= at_low + between:
            self.value = high
        else:
            self.low, self.high, self.inside, self.pivots, self.margin = low, high, between, pivots, 2
            self.before += less + at_low


def _within(name: str, low: float | None, high: float | None) -> Column:
    value = F.col(f"`{name}`")
    bounds = ([] if low is None else [value > F.lit(low)]) + ([] if high is None else [value < F.lit(high)])
    return reduce(and_, bounds, value.isNotNull())


def _sketch(name: str, chosen: Column) -> Column:
    return F.percentile_approx(F.when(chosen, F.col(f"`{name}`")), F.split(F.lit(SHARES), ",").cast("array<double>"), ACCURACY)


def exact_quantiles(rows: DataFrame, columns: Sequence[str], ps: Sequence[float], gather: int = 50_000) -> DataFrame:
    """``column_name, p, value``: the interpolated quantiles that ``percentile`` gives, for columns of any number of values.

    No task holds more than ``gather`` values of a range.  NULLs don't count, NaN
    is the largest value, and a column without values has NULL quantiles.
    """
    rows = rows.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    first = rows.agg(*[m for i, c in enumerate(columns) for m in (
        F.count(F.col(f"`{c}`")).alias(f"n{i}"), _sketch(c, F.lit(True)).alias(f"s{i}"))]).first()
    sizes = {c: first[f"n{i}"] for i, c in enumerate(columns)}
    places = {(c, p): p * (sizes[c] - 1) for c in columns for p in ps if sizes[c]}
    ranks = {(c, r) for (c, _), place in places.items() for r in (math.floor(place), math.ceil(place))}
    searches = {(c, r): _Search(c, r, sizes[c], first[f"s{columns.index(c)}"]) for c, r in sorted(ranks)}

    while wide := [s for s in searches.values() if s.value is None and s.inside > gather]:
        cuts = {(s.column, s.low, s.high, *s.around()): None for s in wide}  # neighbouring ranks share theirs
        measures = []
        for i, (c, low, high, a, b) in enumerate(cuts):
            value, old = F.col(f"`{c}`"), _within(c, low, high)
            new = _within(c, a, b)
            measures += [F.count_if(old & (value < F.lit(a))).alias(f"less{i}"), F.count_if(value == F.lit(a)).alias(f"low{i}"),
                         F.count_if(new).alias(f"in{i}"), F.count_if((value == F.lit(b)) & F.lit(a != b)).alias(f"high{i}"),
                         _sketch(c, new).alias(f"s{i}")]
        asked = reduce(or_, [_within(c, low, high) for c, low, high, _, _ in cuts])
        found = rows.where(asked).agg(*measures).first()
        number = {cut: i for i, cut in enumerate(cuts)}
        for s in wide:
            a, b = s.around()
            i = number[s.column, s.low, s.high, a, b]
            s.narrow(a, b, *[found[f"{m}{i}"] for m in ("less", "low", "in", "high", "s")])

    if close := [s for s in searches.values() if s.value is None]:
        asked = reduce(or_, [_within(s.column, s.low, s.high) for s in close])
        ranges = {(s.column, s.low, s.high): None for s in close}
        listed = rows.where(asked).agg(*[F.sort_array(F.collect_list(F.when(_within(*r), F.col(f"`{r[0]}`")))).alias(f"r{i}")
                                         for i, r in enumerate(ranges)])
        number = {r: i for i, r in enumerate(ranges)}
        values = listed.select(*[F.col(f"r{number[s.column, s.low, s.high]}")[s.rank - s.before] for s in close]).first()
        for s, value in zip(close, values):
            s.value = value

    def quantile(c: str, p: float) -> float | None:
        if not sizes[c]:
            return None
        place = places[c, p]
        low, high = searches[c, math.floor(place)].value, searches[c, math.ceil(place)].value
        return low if low == high else (math.ceil(place) - place) * low + (place - math.floor(place)) * high

    return rows.sparkSession.createDataFrame([(c, float(p), quantile(c, p)) for c in columns for p in ps],
                                             "column_name string, p double, value double")
