"""Profiles built up in parts equal those of the whole table, and estimates stay close to exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerowx.operators.daily_profile import DailyProfiles
from aerowx.sources import tables
from conftest import data_dir


def test_profiles_grow_with_later_rows(spark, scratch):
    flights = tables.flights(spark, data_dir("sf0.001"))
    whole, parts = (DailyProfiles(spark, f"{scratch}/{name}", "fl_date") for name in ("whole", "parts"))
    whole.add(flights)
    for late in (False, True):
        parts.add(flights.where((F.pmod(F.xxhash64(*flights.columns), F.lit(3)) == 0) == F.lit(late)))
    found = {(r.fl_date, r.column_name): r for r in whole.read().collect()}
    grown = {(r.fl_date, r.column_name): r for r in parts.read().collect()}
    assert found.keys() == grown.keys()
    for cell, row in found.items():  # merged sketches estimate a little differently
        assert row[2:4] == grown[cell][2:4] and abs(row.distinct_to_date - grown[cell].distinct_to_date) <= 0.03 * row.distinct_to_date
    assert len({c for _, c in found}) == 31
    columns = ["airline", "fl_number", "dep_delay", "dest_city"]
    exact = flights.groupBy("fl_date").agg(F.count(F.lit(1)).alias("n"), *[F.count_distinct(c).alias(c) for c in columns],
                                           *[F.count_if(F.col(c).isNull()).alias(f"{c}_missing") for c in columns]).collect()
    for day in exact:
        for c in columns:
            row = found[day.fl_date, c]
            assert (row.row_count, row.missing_count) == (day.n, day[f"{c}_missing"]) and abs(row.distinct_day - day[c]) <= 0.05 * day[c]
    last = max(d.fl_date for d in exact if d.fl_date)
    for c in columns:
        n = flights.where("fl_date is not null").agg(F.count_distinct(c)).first()[0]
        assert abs(found[last, c].distinct_to_date - n) <= 0.05 * n
