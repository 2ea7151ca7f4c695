"""Tables read by name: refills, failed refills, and joins that leave a bucketed table where it lies."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql.types import StructType

from aerowx.plans.catalog_jobs import warehouse_tables_by_name
from aerowx.sources.catalog import NamedTables
from aerowx.sources.warehouse import Warehouse
from conftest import data_dir
from test_plans import plan_text


def test_refills_keep_the_declared_columns(spark, scratch):
    named, space = NamedTables(spark, scratch), f"n{uuid.uuid4().hex[:8]}"
    declared = StructType.fromDDL("a bigint, b string")
    named.refill(space, "t", spark.createDataFrame([(1, "x")], "a int, b string"), declared)
    named.refill(space, "t", spark.createDataFrame([("y", "2", 0), ("z", None, 0)], "b string, a string, other int"), declared)
    table = spark.table(f"{space}.t")
    assert table.schema.simpleString() == declared.simpleString() and sorted(table.collect(), key=str) == [(2, "y"), (None, "z")]
    with pytest.raises(Exception, match="a cannot hold many"):
        named.refill(space, "t", spark.createDataFrame([("many", "q")], "a string, b string"), declared)
    with pytest.raises(ValueError, match="lack columns"):
        named.refill(space, "t", spark.createDataFrame([(1,)], "a int"), declared)
    assert spark.table(f"{space}.t").count() == 2


def test_a_bucketed_table_is_not_shuffled_for_joins(spark, scratch):
    named, space = NamedTables(spark, scratch), f"n{uuid.uuid4().hex[:8]}"
    for _ in range(2):  # published anew under the same name
        named.publish(space, "w", spark.range(500).selectExpr("id AS k", "id % 7 AS v"), (8, ["k"]))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.range(1000).selectExpr("id AS k", "id AS n").join(spark.table(f"{space}.w"), "k")
        plan = plan_text(joined)
        assert joined.count() == 500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1 and "SortMergeJoin" in plan


def test_star_tables_are_named_where_they_lie(spark, scratch):
    store, named, space = Warehouse(spark, f"{scratch}/star"), NamedTables(spark, f"{scratch}/named"), f"n{uuid.uuid4().hex[:8]}"

    def load(rows, kept):
        version, _ = store.stage_star("s", {"dim": spark.range(3)})
        fact, days = store.stage_days("s", version, "fact", spark.createDataFrame(rows, "day bigint, n bigint"), "day")
        store.publish_star("s", version, {"fact": {"day": "day", "schema": fact.schema, "days": kept | days}})
        for table in ("dim", "fact"):
            named.publish(space, table, store.read_star("s", table), folder=store.star_folder("s", table))
        files = {t: spark.table(f"{space}.{t}").inputFiles() for t in ("dim", "fact")}
        return days, sorted(spark.table(f"{space}.fact").collect(), key=str), {t: all("/star/s/" in f for f in fs) for t, fs in files.items()}

    first, rows, in_place = load([(1, 10), (2, 20), (None, 30)], {})
    assert rows == [(1, 10), (2, 20), (None, 30)] and in_place == {"dim": True, "fact": True}
    # The second version keeps day 1 and the rows without a day, so its fact lies in two folders.
    _, rows, in_place = load([(2, 21), (2, 21)], {day: v for day, v in first.items() if day != "2"})
    assert rows == [(1, 10), (2, 21), (2, 21), (None, 30)] and in_place == {"dim": True, "fact": False}


def test_all_layers_are_named(spark, scratch):
    found = {(r.namespace, r.table_name): r.column_count for r in warehouse_tables_by_name(spark, data_dir("sf0.001"), scratch).collect()}
    assert [found["public", t] for t in ("dim_airline", "dim_origin_city", "dim_dest_city", "dim_date", "fact_flights")] == [3, 3, 3, 7, 61]
    assert [found["stg", t] for t in ("flights_cleaned", "weather_cleaned", "flights_standardized", "weather_standardized",
                                      "flights_weather_merged")] == [30, 15, 36, 17, 71]
    assert len(found) == 21 and found["gold_star", "fact_flight"] == 37
