"""Loads, restarts and streams: reruns give the same tables, late rows are never lost.

Rows written here are made up for the tests.
"""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from aerowx.plans import loads
from aerowx.plans.load_jobs import SOURCE_TABLES, flights_typed_load, source_ingest_stats
from aerowx.sources import tables
from aerowx.sources.tables import FLIGHTS_DDL, WEATHER_HOURLY_DDL, schema_of
from aerowx.sources.text import load_typed_csv, write_csv
from aerowx.sources.warehouse import Warehouse
from aerowx.streaming import jobs as streams
from aerowx.streaming.upsert import upsert_batch
from conftest import data_dir


def rows_of(df, drop=()):
    rows = [tuple(r) for r in df.drop(*drop).collect()]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_city_star_load_is_repeatable(spark, scratch):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, scratch)
    args = (spark, tables.flights(spark, folder), tables.weather_feed_lines(spark, folder), wh)
    first = {r["table_name"]: (r["row_count"], r["column_count"]) for r in loads.etl_city_star_load(*args).collect()}
    fact1 = rows_of(wh.read_star("city_star", "fact_flights"))
    second = {r["table_name"]: (r["row_count"], r["column_count"]) for r in loads.etl_city_star_load(*args).collect()}
    assert first == second
    assert [first[t][1] for t in loads.CITY_STAR_ORDER] == [3, 3, 3, 7, 61]
    assert fact1 == rows_of(wh.read_star("city_star", "fact_flights"))


@pytest.mark.parametrize("stopped_after", ["raw", "stg", "gold"])
def test_layered_load_resumes_to_the_same_star(spark, scratch, stopped_after):
    folder = data_dir("sf0.001")
    inputs = (tables.flights(spark, folder), tables.weather_sites(spark, folder),
              tables.weather_hourly(spark, folder))
    full = Warehouse(spark, os.path.join(scratch, "full"))
    loads.elt_airport_star_load(spark, *inputs, full)
    resumed = Warehouse(spark, os.path.join(scratch, "resumed"))
    assert loads.elt_airport_star_load(spark, *inputs, resumed, stop_after=stopped_after) is None
    assert resumed.current_version("gold_star") is None
    summary = loads.elt_airport_star_load(spark, *inputs, resumed, resume=True)
    counts = {r["table_name"]: r["column_count"] for r in summary.collect()}
    assert [counts[t] for t in loads.AIRPORT_STAR_ORDER] == [6, 3, 5, 4, 18, 37]
    for t in loads.AIRPORT_STAR_ORDER:
        drop = ("flight_key",) if t == "fact_flight" else ()
        assert rows_of(full.read_star("gold_star", t), drop) == rows_of(resumed.read_star("gold_star", t), drop)


def test_typed_load_round_trips_and_fails_on_bad_value(spark, scratch):
    folder = data_dir("odd")
    loaded = flights_typed_load(spark, folder, os.path.join(scratch, "csv"))
    assert rows_of(loaded) == rows_of(tables.flights(spark, folder))
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    header = ",".join(schema_of(FLIGHTS_DDL).fieldNames())
    line = ["2021-01-01", "A", "A: X", "X", "not-a-number"] + [""] * 27
    with open(os.path.join(bad, "part.csv"), "w") as fh:
        fh.write(header + "\n" + ",".join(line) + "\n")
    with pytest.raises(Exception):
        load_typed_csv(spark, bad, FLIGHTS_DDL).collect()


def _single_file(df, folder, name):
    """Writes ``df`` as the one Parquet file ``<folder>/<name>.parquet``, the layout of arriving files."""
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, "out"))
    os.makedirs(folder, exist_ok=True)
    part = glob.glob(os.path.join(tmp, "out", "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(folder, f"{name}.parquet"))


def _weather_file(spark, folder, name, rows):
    df = (spark.createDataFrame(rows, "location_id long, t string, temperature_2m double")
          .select("location_id", F.to_timestamp_ntz("t").alias("time"), "temperature_2m"))
    for f in schema_of(WEATHER_HOURLY_DDL).fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    _single_file(df.select(*schema_of(WEATHER_HOURLY_DDL).fieldNames()), folder, name)


def test_weather_upsert_keeps_late_corrections_and_restarts(spark, scratch):
    src = os.path.join(scratch, "src")
    _weather_file(spark, src, "weather_hourly_1", [(1, "2021-01-01 00:00:00", 1.0), (1, "2021-01-01 01:00:00", 2.0)])
    _weather_file(spark, src, "weather_hourly_2", [(2, "2021-01-02 05:00:00", 3.0),
                                                  (1, "2021-01-01 00:00:00", 9.0)])
    table, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    stream = streams.file_stream(spark, src, "weather_hourly", WEATHER_HOURLY_DDL, files_per_batch=1)
    streams.run_weather_upsert(stream, table, ck)
    got = {(r["location_id"], str(r["time"])): r["temperature_2m"] for r in spark.read.parquet(table).collect()}
    assert got == {(1, "2021-01-01 00:00:00"): 9.0, (1, "2021-01-01 01:00:00"): 2.0,
                   (2, "2021-01-02 05:00:00"): 3.0}
    _weather_file(spark, src, "weather_hourly_3", [(1, "2021-01-01 01:00:00", 4.0)])
    streams.run_weather_upsert(streams.file_stream(spark, src, "weather_hourly", WEATHER_HOURLY_DDL), table, ck)
    got = {(r["location_id"], str(r["time"])): r["temperature_2m"] for r in spark.read.parquet(table).collect()}
    assert len(got) == 3 and got[(1, "2021-01-01 01:00:00")] == 4.0 and got[(1, "2021-01-01 00:00:00")] == 9.0


def test_daily_city_delays_update_past_days(spark, scratch):
    src = os.path.join(scratch, "flights")
    names = schema_of(FLIGHTS_DDL).fieldNames()

    def write(name, rows):
        full = [tuple(r.get(c) for c in names) for r in rows]
        _single_file(spark.createDataFrame(full, schema_of(FLIGHTS_DDL)), src, name)

    import datetime as dt
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    base = {"origin_city": "Port Aldren, NW", "dest_city": "Kestrel Bay, SE"}
    write("flights_raw_1", [{**base, "fl_date": d1, "cancelled": 0.0, "dep_delay": 10.0},
                            {**base, "fl_date": d2, "cancelled": 1.0},
                            {"origin_city": "Elsewhere", "dest_city": "Kestrel Bay, SE", "fl_date": d1}])
    write("flights_raw_2", [{**base, "fl_date": d1, "cancelled": 0.0, "dep_delay": 20.0},
                            {**base, "fl_date": d1, "cancelled": 0.0, "dep_delay": 20.0}])
    table, ck = os.path.join(scratch, "t"), os.path.join(scratch, "ck")
    streams.run_daily_city_delays(streams.file_stream(spark, src, "flights_raw", FLIGHTS_DDL, 1), table, ck)
    got = {str(r["fl_date"]): tuple(r)[2:] for r in streams.read_daily_city_delays(spark, table).collect()}
    assert got == {"2021-01-01": (3, 0, pytest.approx(50 / 3)), "2021-01-02": (1, 1, None)}


def test_reports_over_the_stored_star_match_the_raw_jobs(spark, scratch):
    from aerowx.plans import etl_jobs
    from aerowx.plans.load_jobs import city_star_reports, etl_city_star_load

    folder = data_dir("odd")
    etl_city_star_load(spark, folder, scratch)
    stored = city_star_reports(spark, scratch)
    for name in ("storm_survival_rate", "hub_resilience", "delay_by_rain", "airline_monthly_punctuality"):
        assert rows_of(stored[name]) == rows_of(getattr(etl_jobs, name)(spark, folder)), name


def test_fresh_run_forgets_layers_of_an_older_run(spark, scratch):
    folder = data_dir("sf0.001")
    inputs = (tables.flights(spark, folder), tables.weather_sites(spark, folder),
              tables.weather_hourly(spark, folder))
    wh = Warehouse(spark, scratch)
    loads.elt_airport_star_load(spark, *inputs, wh, stop_after="gold")
    assert all(wh.is_complete(layer) for layer in ("raw", "stg", "gold"))
    loads.elt_airport_star_load(spark, *inputs, wh, stop_after="raw")
    assert wh.is_complete("raw") and not wh.is_complete("stg") and not wh.is_complete("gold")


def test_upserts_keep_rows_without_a_date(spark, scratch):
    schema = "city string, day date, n int"
    for batch in ([("a", None, 1), ("b", None, 1)], [("b", None, 2), ("c", None, 3)]):
        upsert_batch(spark.createDataFrame(batch, schema), scratch + "/t", ["city", "day"], "day")
    assert sorted((r.city, r.n) for r in spark.read.parquet(scratch + "/t").collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_typed_load_keeps_line_breaks(spark, scratch):
    texts = ["two\nlines", "cr\r\nlf", 'a "quote", comma', " blanks ", "", None]
    write_csv(spark.createDataFrame(list(enumerate(texts)), "n long, text string"), scratch + "/csv")
    assert dict(map(tuple, load_typed_csv(spark, scratch + "/csv", "n long, text string").collect())) == dict(enumerate(texts))


def test_files_without_rows_count_as_stored_bytes(spark, scratch):
    for name in SOURCE_TABLES:
        rows = spark.createDataFrame([(1,)], "x int").repartition(1)
        rows.write.parquet(f"{scratch}/{name}.parquet")
        rows.where("false").write.mode("append").parquet(f"{scratch}/{name}.parquet")
    for row in source_ingest_stats(spark, scratch).collect():
        files = glob.glob(f"{scratch}/{row.table_name}.parquet/part-*.parquet")
        assert len(files) == 2 and row.file_bytes == sum(map(os.path.getsize, files)) and row.row_count == 1
