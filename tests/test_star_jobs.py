"""Correlations and the comparison of two facts on small rows and on the stored tables."""

from __future__ import annotations

import numpy as np
import pytest

from aerowx.plans import etl_jobs, star_jobs
from conftest import data_dir


def test_correlations_equal_numpy(spark):
    random = np.random.default_rng(2)
    rows = [(int(random.integers(0, 50)), int(random.integers(5, 30)), None if i % 9 == 0 else int(random.integers(-9, 40)),
             float(i % 7 == 0), None if i % 5 == 0 else float(random.normal()), 3.0) for i in range(300)]
    fact = spark.createDataFrame(rows, "dep_delay long, taxi_out long, arr_delay long, cancelled double, wind double, flat double")
    found = {(r.weather_column, r.outcome): r for r in star_jobs.correlations(fact, ["wind", "flat"]).collect()}
    assert len(found) == 8
    for n, outcome in enumerate(["dep_delay", "taxi_out", "arr_delay", "cancelled"]):
        pairs = [(r[4], r[n]) for r in rows if r[4] is not None and r[n] is not None and (n == 3 or r[3] == 0)]
        assert found["wind", outcome].pairs == len(pairs)
        assert found["wind", outcome].correlation == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1])
        assert found["flat", outcome].correlation is None
    empty = star_jobs.correlations(fact.where("false"), ["wind"]).collect()
    assert [r.pairs for r in empty] == [0] * 4


def test_reconciliation_counts_flights_once(spark):
    schema = "date_key long, a long, b double"
    city = spark.createDataFrame([(1, 1, None), (1, 1, None), (1, 2, 0.5), (None, 7, 1.0)], schema)
    airport = spark.createDataFrame([(1, 1, None), (2, 3, 1.0), (2, 3, 1.0)], schema)
    found = {r.date_key: tuple(r)[1:] for r in star_jobs.reconcile(city, airport, ["a", "b"]).collect()}
    assert found == {1: (3, 1, 2, 1, 1, 0), 2: (0, 2, 0, 1, 0, 1), None: (1, 0, 1, 0, 1, 0)}


def test_jobs_over_the_stored_tables(spark):
    assert star_jobs.weather_performance_correlation(spark, data_dir("sf0.001")).count() == 100
    days = star_jobs.star_flight_reconciliation(spark, data_dir("sf0.001")).collect()
    assert days and all(d.city_flights - d.only_city == d.airport_flights - d.only_airport for d in days)


def test_reports_from_the_store_equal_those_from_raw_tables(spark, scratch):
    folder = data_dir("sf0.001")
    stored = star_jobs.city_star_reports_from_store(spark, folder, scratch).collect()
    again = star_jobs.city_star_reports_from_store(spark, "/nowhere", scratch)  # reads the store alone
    assert sorted(map(str, again.collect())) == sorted(map(str, stored))
    direct = star_jobs.report_values("delay_by_rain", etl_jobs.delay_by_rain(spark, folder)).union(
        star_jobs.report_values("delay_by_weather_code", etl_jobs.delay_by_weather_code(spark, folder))).collect()
    assert direct and sorted(map(str, direct)) == sorted(
        str(r) for r in stored if r.report in ("delay_by_rain", "delay_by_weather_code"))
