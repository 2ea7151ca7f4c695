"""Jobs whose results leave one choice open, checked on everything that is fixed."""

from __future__ import annotations

import os

from aerowx.plans import elt_jobs
from aerowx.plans.airport_star import FACT_FLIGHT_WITHOUT_FLIGHT_KEY_SQL
from aerowx.plans.reference_sql import expand_includes
from aerowx.streaming import jobs as streams
from compare import duckdb_rows, rows_equal
from conftest import data_dir

MEASURES = ["temperature_2m", "precipitation", "rain", "snowfall", "weather_code", "surface_pressure",
            "cloud_cover", "cloud_cover_low", "wind_speed_10m", "wind_speed_100m", "wind_direction_10m",
            "wind_direction_100m", "wind_gusts_10m"]


def test_fact_flight_keys_are_exact_and_flight_keys_consecutive(spark):
    folder = data_dir("odd")
    fact = elt_jobs.airport_fact_flight(spark, folder)
    rows = fact.collect()
    assert sorted(r["flight_key"] for r in rows) == list(range(1, len(rows) + 1))
    got = [tuple(r)[1:] for r in rows]
    _, want = duckdb_rows(folder, expand_includes(FACT_FLIGHT_WITHOUT_FLIGHT_KEY_SQL))
    ok, msg = rows_equal(got, want)
    assert ok, msg


def test_weather_dimension_single_keys_exact(spark):
    folder = data_dir("odd")
    dim = elt_jobs.airport_dim_weather(spark, folder).collect()
    keys = [(r["location_id"], r["date_key"], r["time_key"]) for r in dim]
    assert [r["weather_key"] for r in sorted(dim, key=lambda r: r["weather_key"])] == list(range(1, len(dim) + 1))
    assert sorted(keys) == [k for _, k in sorted((r["weather_key"], (r["location_id"], r["date_key"], r["time_key"]))
                                                 for r in dim)]
    cols = ", ".join(f"CAST(min({m}) AS DOUBLE)" for m in MEASURES)
    _, want = duckdb_rows(folder, f"""
        SELECT location_id, CAST(strftime(time, '%Y%m%d') AS BIGINT), CAST(hour(time) * 100 + minute(time) AS INTEGER),
               min(time), count(*), {cols}
        FROM weather_hourly GROUP BY 1, 2, 3""")
    by_key = {(r[0], r[1], r[2]): r for r in want}
    assert set(keys) == set(by_key)
    for r in dim:
        w = by_key[(r["location_id"], r["date_key"], r["time_key"])]
        assert r["obs_time"] == w[3]
        if w[4] == 1:
            assert tuple(r[m] for m in MEASURES) == tuple(w[5:])


def test_stream_upsert_keeps_every_key_and_single_keys_exact(spark, scratch):
    folder = data_dir("odd")
    out = streams.weather_stream_upsert(spark, folder, os.path.join(scratch, "up")).collect()
    keys = [(r["location_id"], r["time"]) for r in out]
    assert len(keys) == len(set(keys))
    cols = ", ".join(f"min({m})" for m in MEASURES)
    _, want = duckdb_rows(folder, f"SELECT location_id, time, count(*), {cols} FROM weather_hourly GROUP BY 1, 2")
    by_key = {(r[0], r[1]): r for r in want}
    assert set(keys) == set(by_key)
    for r in out:
        w = by_key[(r["location_id"], r["time"])]
        if w[2] == 1:
            assert tuple(r[m] for m in MEASURES) == tuple(w[3:])
