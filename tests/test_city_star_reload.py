"""Reloading the city star: which days are written anew, and that the star equals a full load."""

from __future__ import annotations

import datetime
import glob
import re

from pyspark.sql import functions as F

from aerowx.operators.joins import beside_by_day
from aerowx.operators.metrics import counted, grouped_metrics
from aerowx.plans import loads
from aerowx.session import wide_row_steps
from aerowx.sources import tables
from aerowx.sources.warehouse import Warehouse
from conftest import data_dir
from test_plans import plan_text

INPUT = "kind string, name string, value string"


def test_changed_days(spark):
    old = spark.createDataFrame([("day", "2021-01-01", "3"), ("day", "", "1"), ("day", "2021-01-03", "2"), ("label", "a/x", "0"), ("weather", "", "w")], INPUT)

    def days(*changes):
        gone = [c[:2] for c in changes]
        kept = [tuple(r) for r in old.collect() if (r.kind, r.name) not in gone]
        found = loads.changed_days(old, spark.createDataFrame([*kept, *[c for c in changes if c[2]]], INPUT))
        return found and sorted(found)

    assert days() == []
    assert days(("day", "", "2"), ("day", "2021-01-02", "5"), ("day", "2021-01-03", None)) == ["", "2021-01-02", "2021-01-03"]
    assert days(("label", "a/y", "1")) == []  # a new label moves no code
    assert days(("label", "a/x", "1")) is None and days(("weather", "", "v")) is None and days(("city", "c", " ")) is None


def test_only_changed_days_are_written(spark, scratch):
    folder = data_dir("sf0.001")
    flights, feed = tables.flights(spark, folder), tables.weather_feed_lines(spark, folder)
    full = Warehouse(spark, scratch + "/full")
    loads.etl_city_star_load(spark, flights, feed, full)
    fact = full.read_star("city_star", "fact_flights")
    # A flight of a busy day goes missing; the lists of cities and the labels stay.
    day = fact.groupBy("date_key").count().orderBy(F.desc("count")).first().date_key
    date = datetime.datetime.strptime(str(day), "%Y%m%d").date()
    number = fact.where(F.col("date_key") == day).agg(F.min("fl_number")).first()[0]
    earlier = flights.where(~F.coalesce((F.col("fl_date") == F.lit(date)) & (F.col("fl_number") == number), F.lit(False)))
    store = Warehouse(spark, scratch + "/store")
    loads.etl_city_star_load(spark, earlier, feed, store)
    before = store.current_days("city_star", "fact_flights")
    found = loads.reload_city_star(spark, flights, feed, store).collect()
    assert [r.date_key for r in found if r.reloaded] == [day] and sum(r.row_count for r in found) == fact.count()
    after = store.current_days("city_star", "fact_flights")
    assert {d for d, version in after.items() if before.get(d) != version} == {str(day)}
    for table in loads.CITY_STAR_ORDER:
        assert sorted(map(str, store.read_star("city_star", table).collect())) == sorted(map(str, full.read_star("city_star", table).collect()))


def test_files_do_not_grow_with_the_number_of_days(spark, scratch):
    store, schema = Warehouse(spark, scratch), "day long, n int"
    rows = spark.createDataFrame([(day, 1) for day in range(300)] + [(None, 1)], schema).coalesce(2)
    for version, part in (("1", rows), ("2", rows.where("day = 7 OR day IS NULL").withColumn("n", F.lit(2)))):
        _, days = store.stage_days("s", version, "t", part, "day")
        present = (store.current_days("s", "t") if store.current_version("s") else {}) | days
        present.pop("8", None)  # a day that lost all its rows
        store.publish_star("s", version, {"t": {"day": "day", "schema": rows.schema, "days": present}})
    assert len(glob.glob(f"{scratch}/s/days/t/v=1/**/*.parquet", recursive=True)) == 2
    found = {r.day: r.n for r in store.read_star("s", "t").collect()}
    assert found == {day: 2 if day in (7, None) else 1 for day in [*range(300), None] if day != 8}


def test_joins_by_day_shuffle_flights_once(spark):
    flights = spark.createDataFrame([(1, 5, 6), (1, 6, 5), (2, 5, 5), (None, 5, 5)], "d long, a long, b long")
    weather = spark.createDataFrame([(1, 5, "x"), (1, 6, "y"), (1, 6, "z"), (3, 5, "w")], "day long, k long, w string")

    def joined(max_rows):
        out, table = beside_by_day(flights, "d", weather, "day", max_rows)
        for side in ("a", "b"):
            renamed = table.select(F.col("day").alias(f"{side}_day"), F.col("k").alias(f"{side}_k"), F.col("w").alias(f"{side}_w"))
            out = out.join(renamed, (F.col("d") == F.col(f"{side}_day")) & (F.col(side) == F.col(f"{side}_k")), "left")
        return out.select("d", "a", "b", "a_w", "b_w")

    with wide_row_steps(spark):
        large = joined(3)
        plan, rows = plan_text(large), sorted(map(str, large.collect()))
    assert len(rows) == 6 and rows == sorted(map(str, joined(4).collect())) == sorted(map(str, joined(3).collect()))
    assert "hashpartitioning(d" in plan and not re.search(r"Arguments: hashpartitioning\(\w+#\w+, \w+#", plan)


def test_groupings_share_one_pass(spark):
    rows = spark.createDataFrame([("x", 1, 5), ("x", None, 7), (None, 1, None), ("y", 1, 1)], "a string, b int, v long")
    found = grouped_metrics(rows, {"all": [], "a": ["a"], "both": ["a", "b"]}, {"n": F.lit(1), "v": F.col("v"), "big": counted(F.col("v") > 4)})
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        ("all", None, None, 4, 13, 2), ("a", "x", None, 2, 12, 2), ("a", None, None, 1, None, 0), ("a", "y", None, 1, 1, 0),
        ("both", "x", 1, 1, 5, 1), ("both", "x", None, 1, 7, 1), ("both", None, 1, 1, None, 0), ("both", "y", 1, 1, 1, 0)]))
    assert grouped_metrics(rows.where("false"), {"all": []}, {"n": F.lit(1)}).count() == 0
