"""Readers, the warehouse writer and small helpers, on files and rows built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aerowx.functions.names import lowercase_columns, place_after
from aerowx.operators.cleaning import sort_limit, value_counts
from aerowx.operators.keys import first_per_key
from aerowx.sources.feed import parse_weather_feed, read_weather_export
from aerowx.sources.tables import weather_feed_lines
from aerowx.sources.text import load_inferred_csv, read_csv_inferred
from aerowx.sources.warehouse import Warehouse
from conftest import data_dir

HEADER = ("location_id;time;temperature_2m (°C);precipitation (mm);rain (mm);snowfall (cm);"
          "weather_code (wmo code);surface_pressure (hPa);cloud_cover (%);cloud_cover_low (%);"
          "wind_speed_10m (km/h);wind_speed_100m (km/h);wind_direction_10m (°);"
          "wind_direction_100m (°);wind_gusts_10m (km/h)")


def test_export_files_read_like_the_line_table(spark, scratch):
    lines = weather_feed_lines(spark, data_dir("odd"))
    ordered = [r["line"] for r in lines.orderBy("line_no").collect()]
    folder = os.path.join(scratch, "export")
    os.makedirs(folder)
    half = len(ordered) // 2
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("\n".join(ordered[:half]) + "\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("\n".join([ordered[0]] + ordered[half:]) + "\n")
    got = sorted(map(tuple, read_weather_export(spark, folder).collect()), key=str)
    want = sorted(map(tuple, parse_weather_feed(lines).collect()), key=str)
    assert got == want


def test_comma_export_is_accepted(spark, scratch):
    path = os.path.join(scratch, "comma.csv")
    with open(path, "w") as fh:
        fh.write(HEADER.replace(";", ",") + "\n")
        fh.write("1,2021-01-01T05:00,1.5,0.0,0.0,0.0,3,1000.0,50,10,5.0,8.0,90,95,12.0\n")
    row = read_weather_export(spark, path).first()
    assert (row["location_id"], row["time_hour_minute"], row["cloud_cover_percent"]) == (1, 500, 50)


def test_inferred_csv_types(spark, scratch):
    path = os.path.join(scratch, "f.csv")
    with open(path, "w") as fh:
        fh.write('A,B,C\n1,"x, y",2.5\n2,z,\n')
    df = read_csv_inferred(spark, path)
    assert [t for _, t in df.dtypes] == ["int", "string", "double"]
    assert df.orderBy("A").collect()[0]["B"] == "x, y"


def test_load_table_checks_keys_and_mode(spark, scratch):
    wh = Warehouse(spark, scratch)
    parent = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    wh.load_table(parent, "w", "parent", primary_key="k")
    with pytest.raises(FileExistsError):
        wh.load_table(parent, "w", "parent", mode="fail")
    dup = spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string")
    with pytest.raises(ValueError):
        wh.load_table(dup, "w", "dup", primary_key="k")
    child = spark.createDataFrame([(10, 1), (11, None), (12, 3)], "id long, k long")
    with pytest.raises(ValueError):
        wh.load_table(child, "w", "child", foreign_keys={"k": (wh.read("w", "parent"), "k")})
    ok = wh.load_table(child.where("k IS NULL OR k = 1"), "w", "child",
                       foreign_keys={"k": (wh.read("w", "parent"), "k")})
    assert ok.count() == 2
    messy = spark.createDataFrame([(1, 2.0)], "`Cloud Cover (%)` long, `Wind Speed (km/h)` double")
    assert wh.load_table(messy, "w", "named").columns == ["cloud_cover_percent", "wind_speed_kmh"]


def test_reload_keeps_the_stored_schema(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write(spark.createDataFrame([(1, 1.5)], "k long, v double"), "w", "t")
    new = spark.createDataFrame([(2.0, 7, "extra")], "v double, k int, other string")
    out = wh.reload(new, "w", "t")
    assert out.dtypes == [("k", "bigint"), ("v", "double")]
    assert [tuple(r) for r in out.collect()] == [(7, 2.0)]
    out2 = wh.reload(wh.read("w", "t").withColumn("v", F.col("v") + 1), "w", "t")
    assert [tuple(r) for r in out2.collect()] == [(7, 3.0)]


def test_first_per_key_and_small_helpers(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", None, "z"), ("b", 2, "w"), ("a", 1, "b")],
                               "k string, t int, v string")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], ["t"]).collect())
    assert got == [("a", 1, "b"), ("b", None, "z")]
    assert place_after(df, "v", "k").columns == ["k", "v", "t"]
    assert lowercase_columns(df.toDF("K", "T", "V")).columns == ["k", "t", "v"]
    counts = {r["k"]: r["count"] for r in value_counts(df, "k").collect()}
    assert counts == {"a": 3, "b": 2}
    top = sort_limit(df, [F.desc_nulls_last("t"), F.asc("v")], 2).collect()
    assert [r["v"] for r in top] == ["x", "w"]


def test_command_line_lists_and_runs_jobs(spark, scratch, capsys):
    from aerowx.__main__ import available_jobs, main
    from aerowx.session import recommended_partitions

    jobs = available_jobs()
    assert {"storm_survival_rate", "gold_final_merged", "weather_stream_upsert"} <= set(jobs)
    assert main(["list"]) == 0 and "delay_by_rain" in capsys.readouterr().out
    out = os.path.join(scratch, "rain")
    assert main(["run", "delay_by_rain", "--data", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() >= 1
    assert recommended_partitions(100 * 2**40) == 409600 and recommended_partitions(10) == 8


def test_types_follow_from_every_field(spark, scratch):
    # Made-up fields; the second file decides some of the types.
    header = "WHOLE,REAL,DAY,MOMENT,CODE,NONE,NOTE,WRONG_DAY,HUGE\n"
    os.makedirs(f"{scratch}/files")
    with open(f"{scratch}/files/a.csv", "w") as file:
        file.write(header + '1,1,2021-01-01,2021-01-01,7,,"two\nlines, ""quoted""",2021-02-28,1\n' + '-2,,,2021-01-01T05:00:00,8,,"",2021-02-30,\n')
    with open(f"{scratch}/files/b.csv", "w") as file:
        file.write(header + "3,-2.5e3,2020-02-29,,NA,,null,,99999999999999999999\n")
    rows, found = load_inferred_csv(spark, f"{scratch}/files")
    assert {r.column_name: (r.inferred_type, r.missing_count) for r in found.collect()} == {
        "whole": ("bigint", 0), "real": ("double", 1), "day": ("date", 1), "moment": ("timestamp_ntz", 1), "code": ("string", 0),
        "none": ("string", 3), "note": ("string", 1), "wrong_day": ("string", 1), "huge": ("double", 1)}
    assert {r.row_count for r in found.collect()} == {3}
    assert dict(rows.dtypes) == {r.column_name: r.inferred_type for r in found.collect()}
    assert {r.whole: (r.real, r.note) for r in rows.collect()} == {1: (1.0, 'two\nlines, "quoted"'), -2: (None, None), 3: (-2500.0, "null")}
