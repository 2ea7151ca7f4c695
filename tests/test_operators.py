"""Edge cases of the operators on small rows built here.

The flight and weather rows below are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerowx.operators import profiling as prof
from aerowx.operators.cleaning import top_k_filter
from aerowx.operators.encoding import UnknownCategoryError, label_dictionary
from aerowx.operators.keys import KeptKeys, consecutive_key
from aerowx.plans import etl, reports
from aerowx.plans.load_jobs import land_weather_hourly
from aerowx.sources.feed import parse_weather_feed
from aerowx.sources.tables import FLIGHTS_DDL, column_names, schema_of

FIELDS = column_names(FLIGHTS_DDL)


def flights(spark, rows):
    """Flights from partial dicts; unspecified columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in FIELDS) for r in rows], schema_of(FLIGHTS_DDL))


FLOWN = dict(dep_time=1000.0, dep_delay=5.0, taxi_out=10.0, wheels_off=1010.0, wheels_on=1100.0,
             taxi_in=5.0, arr_time=1105.0, arr_delay=3.0, air_time=50.0, elapsed_time=65.0,
             cancelled=0.0, diverted=0.0)


def test_top_k_ties_go_to_smaller_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), (None,), (None,)], "city string")
    kept = top_k_filter(df, ["city"], 2)
    assert sorted(r[0] for r in kept.collect()) == ["a", "c", "c"]


def test_clean_keeps_null_flag_and_cancelled_rows(spark):
    rows = [
        {**FLOWN, "airline": "flown ok"},
        {**FLOWN, "airline": "flown missing arrival", "arr_delay": None},
        {"airline": "flag missing", "cancelled": None},
        {"airline": "cancelled", "cancelled": 1.0, "dep_delay": 25.0},
    ]
    out = etl.clean(flights(spark, rows))
    got = {r["airline"]: r for r in out.collect()}
    assert set(got) == {"flown ok", "flag missing", "cancelled"}
    assert got["flag missing"]["delay_due_weather"] == 0.0
    assert "airline_dot" not in out.columns and "cancellation_code" not in out.columns


def test_standardize_fills_cancelled_actuals_and_truncates(spark):
    base = dict(fl_date=None, origin_city="Port Aldren, NW", dest_city="Kestrel Bay, SE",
                airline="Alpha", airline_code="ZZ", origin="AAA", dest="BBB")
    rows = [{**base, "cancelled": 1.0, "dep_delay": 25.0},
            {**base, **FLOWN, "dep_delay": -2.7, "airline": "Beta", "airline_code": "AA"}]
    out = etl.standardize_etl(etl.clean(flights(spark, rows))).collect()
    cancelled = [r for r in out if r["cancelled"] == 1][0]
    flown = [r for r in out if r["cancelled"] == 0][0]
    assert cancelled["dep_delay"] == 25 and cancelled["arr_time"] == 0
    assert flown["dep_delay"] == -2
    assert (cancelled["airline_encode"], cancelled["airline_code_encode"]) == (0, 1)
    assert (flown["airline_encode"], flown["airline_code_encode"]) == (1, 0)
    assert cancelled["origin_cities_encode"] == 0 and cancelled["dest_cities_encode"] == 1


def test_unknown_city_fails_before_any_result(spark):
    rows = [{**FLOWN, "origin_city": "Nowhere, XX", "dest_city": "Kestrel Bay, SE"}]
    with pytest.raises(UnknownCategoryError):
        etl.standardize_etl(etl.clean(flights(spark, rows)))


def test_label_dictionary_is_dense_per_column(spark):
    df = spark.createDataFrame([("b", "y"), ("a", None), ("b", "x"), (None, "x")], "p string, q string")
    got = sorted(tuple(r) for r in label_dictionary(df, ["p", "q"]).collect())
    assert got == [("p", "a", 0), ("p", "b", 1), ("q", "x", 0), ("q", "y", 1)]


def test_consecutive_key_dense_ordered_and_stable(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("v")).repartition(13)
    keyed = consecutive_key(df, "k", order=["v"])
    rows = keyed.orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(1, 5001))
    assert [r["v"] for r in rows] == list(range(5000))
    again = {r["v"]: r["k"] for r in keyed.repartition(3).collect()}
    assert all(again[r["v"]] == r["k"] for r in rows)


def test_boxplot_and_fences(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)] + [(None,)], "x double")
    box = prof.boxplot(df, ["x"]).first()
    assert (box["q1"], box["median"], box["q3"]) == (2.0, 3.0, 4.0)
    assert (box["whisker_low"], box["whisker_high"], box["outliers"]) == (1.0, 4.0, 1)
    fences = prof.iqr_outliers(df, ["x"]).first()
    assert (fences["lower_fence"], fences["upper_fence"], fences["outliers"]) == (-1.0, 7.0, 1)
    capped = sorted(r[0] for r in prof.clamp_to_fences(df, ["x"]).collect() if r[0] is not None)
    assert capped == [1.0, 2.0, 3.0, 4.0, 7.0]


def test_exact_percentile_interpolates(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 11)], "x double")
    assert prof.quantiles(df, ["x"], [0.9]).first()["value"] == pytest.approx(9.1)


def test_histogram_counts_add_up_and_constant_column(spark):
    vals = [0.0, 0.1, 0.2, 0.3, 1.0, 2.5, 3.0, None]
    df = spark.createDataFrame([(v, 4.0) for v in vals], "x double, c double")
    h = prof.histogram(df, ["x", "c"], bins=30)
    x = [r for r in h.collect() if r["column_name"] == "x"]
    assert len(x) == 30 and sum(r["n"] for r in x) == 7
    assert [r for r in x if r["bin"] == 29][0]["n"] == 1
    for r in x:
        inside = [v for v in vals if v is not None and r["lower"] <= v < r["upper"]]
        expected = len(inside) + (1 if r["bin"] == 29 else 0)
        assert r["n"] == expected
    c = [r for r in h.collect() if r["column_name"] == "c"]
    assert [(r["bin"], r["lower"], r["upper"], r["n"]) for r in c] == [(0, 4.0, 4.0, 8)]


def test_kernel_density_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(0, 10, 400).round(), [250.0, 250.0, -90.0]])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = {r["point"]: r for r in prof.kernel_density(df, ["x"], points=200).collect()}
    n, s = len(values), values.std(ddof=1)
    h = s * n ** (-0.2)
    lo, hi = values.min(), values.max()
    for p in (0, 17, 100, 150, 199):
        x = lo + p * (hi - lo) / 199
        want = np.exp(-((x - values) / h) ** 2 / 2).sum() / (n * h * math.sqrt(2 * math.pi))
        assert got[p]["x"] == pytest.approx(x)
        assert got[p]["density"] == pytest.approx(want, rel=1e-9, abs=1e-300)


def test_feed_parse_pads_short_and_skips_long_lines(spark):
    header = ("location_id;time;temperature_2m (°C);precipitation (mm);rain (mm);snowfall (cm);"
              "weather_code (wmo code);surface_pressure (hPa);cloud_cover (%);cloud_cover_low (%);"
              "wind_speed_10m (km/h);wind_speed_100m (km/h);wind_direction_10m (°);"
              "wind_direction_100m (°);wind_gusts_10m (km/h)")
    full = "3;2021-01-01T05:00;-1.5;0.0;0.0;0.10;71;840.2;90;20;12.0;20.0;180;190;30.5"
    lines = [(1, header), (2, full), (3, "3;2021-01-01T06:00;2.0;;0.0;0.0;3;841.0;12.0;1;5.5"),
             (4, full + ";extra"), (5, full.replace("3;2021-01-01T05", "4;2021-01-01T23"))]
    df = spark.createDataFrame(lines, "line_no long, line string")
    out = {r["time"]: r for r in parse_weather_feed(df).collect()}
    assert set(out) == {"2021-01-01T05:00", "2021-01-01T06:00", "2021-01-01T23:00"}
    short = out["2021-01-01T06:00"]
    assert short["precipitation_mm"] is None and short["cloud_cover_percent"] == 12
    assert short["wind_speed_100m_kmh"] is None and short["wind_gusts_10m_kmh"] is None
    assert (short["date"], short["time_hour_minute"]) == (20210101, 600)
    assert out["2021-01-01T23:00"]["time_hour_minute"] == 2300


def test_weather_landing_partitions_input(spark):
    rows = [(1, "2021-01-01 00:00:00", 1.0), (1, "2021-01-01 00:00:00", 2.0), (1, "2021-01-01 01:00:00", 3.0),
            (9, "2021-01-01 00:00:00", 4.0), (2, "2021-01-01 00:00:00", 5.0)]
    w = (spark.createDataFrame(rows, "location_id long, t string, temperature_2m double")
         .select("location_id", F.to_timestamp_ntz("t").alias("time"), "temperature_2m"))
    sites = spark.createDataFrame([(1,), (2,)], "location_id long")
    landed, quarantine = land_weather_hourly(w, sites)
    assert sorted(r["temperature_2m"] for r in landed.collect()) == [3.0, 5.0]
    q = sorted((r["temperature_2m"], r["reason"]) for r in quarantine.collect())
    assert q == [(1.0, "repeated_key"), (2.0, "repeated_key"), (4.0, "unknown_site")]


def _fact(spark, rows):
    ddl = ("airline_key long, origin_city_key long, dest_city_key long, date_key long, dep_delay long, "
           "arr_delay long, taxi_out long, cancelled long, delay_due_weather long, "
           "origin_precipitation_mm double, origin_wind_speed_10m_kmh double, origin_snowfall_cm double, "
           "origin_cloud_cover_percent long, origin_temperature_2m_c double, dest_cloud_cover_percent long, "
           "origin_weather_code_wmo_code long")
    names = [f.split()[0] for f in ddl.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], ddl)


def test_storm_threshold_and_cancelled_on_time(spark):
    storm = dict(origin_precipitation_mm=3.5, origin_wind_speed_10m_kmh=0.0)
    not_storm = dict(origin_precipitation_mm=3.0, origin_wind_speed_10m_kmh=35.0)
    rows = ([{"airline_key": 0, "dep_delay": 0, "cancelled": 1, **storm}] * 50
            + [{"airline_key": 1, "dep_delay": 10, "cancelled": 0, **storm}] * 51
            + [{"airline_key": 1, "dep_delay": None, "cancelled": 0, **storm}]
            + [{"airline_key": 1, "dep_delay": -5, "cancelled": 0, **not_storm}] * 10)
    dim = spark.createDataFrame([(0, "Fifty"), (1, "FiftyTwo")], "airline_key long, airline string")
    out = reports.storm_survival_rate(_fact(spark, rows), dim).collect()
    assert [tuple(r) for r in out] == [("FiftyTwo", 52, 0, 0.0)]


def test_hub_threshold_and_ties(spark):
    dim = spark.createDataFrame([(i, f"C{i}") for i in range(10)], "origin_city_key long, origin_city string")
    rows = [{"origin_city_key": i, "dep_delay": 1} for i in range(10) for _ in range(i + 1)]
    out = reports.hub_city_classification(_fact(spark, rows), dim).collect()
    hubs = [r["origin_city"] for r in out if r["tipe_bandara"].startswith("Major")]
    assert hubs == ["C9"] and out[0]["threshold"] == pytest.approx(9.1)
    tied = rows + [{"origin_city_key": 8, "dep_delay": 1}] * 1
    out = reports.hub_city_classification(_fact(spark, tied), dim).collect()
    assert not [r for r in out if r["tipe_bandara"].startswith("Major")]


def test_kept_keys_continue_and_return(spark):
    def load(codes, stored, number):
        keys = KeptKeys(stored, number)
        found = keys(spark.createDataFrame([(c,) for c in codes], "code string"), "key", ["code"])
        return {r.code: r.key for r in found.collect()}, {"key": keys.assigned["key"]}

    first, stored = load(["b", "d", None], {}, 1)
    assert first == {None: 1, "b": 2, "d": 3}
    second, stored = load(["c", "a", "d"], stored, 2)  # b is gone for now
    assert second == {"a": 4, "c": 5, "d": 3}
    third, stored = load(["a", "b", None, "e"], stored, 3)
    assert third == {None: 1, "b": 2, "a": 4, "e": 6}
    assert {r.code: r.first_load for r in stored["key"].collect()} == {None: 1, "b": 1, "d": 1, "a": 2, "c": 2, "e": 3}
