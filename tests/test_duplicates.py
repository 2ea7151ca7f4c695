"""Repeated rows by fingerprint: the same results as grouping on every column, with unique rows left where they are."""

from __future__ import annotations

import re

from aerowx.operators.duplicates import distinct_rows, duplicate_counts
from aerowx.sources import tables
from conftest import data_dir
from test_plans import plan_text


def test_odd_rows(spark):
    nan = float("nan")
    rows = spark.createDataFrame([("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("", None, 1.0), (None, "", 1.0),
                                  (None, None, nan), (None, None, nan), (None, None, nan), ("x", "y", None)], "`a.b` string, c string, d double")
    assert tuple(duplicate_counts(rows).first()) == (2, 3, 9)
    for bound in (10, 0):
        assert sorted(map(str, distinct_rows(rows, bound).collect())) == sorted(map(str, rows.distinct().collect()))
    assert tuple(duplicate_counts(rows.where("false")).first()) == (0, 0, 0)
    assert distinct_rows(rows.where("false")).count() == 0


def test_unique_rows_are_not_shuffled(spark):
    flights = tables.flights(spark, data_dir("sf0.001"))
    found = distinct_rows(flights)
    assert found.count() == flights.distinct().count()
    whole = [e for e in re.split(r"\n\n", plan_text(found)) if re.match(r"\(\d+\) (Exchange|BroadcastExchange)", e)]
    # Of two readings of the flights, only the one reduced to repeated rows goes through a shuffle.
    assert sum("BroadcastExchange" not in e for e in whole) == 1
