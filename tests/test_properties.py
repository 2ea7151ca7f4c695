"""Properties checked on generated inputs."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerowx.functions.scalar import hhmm_floor_hour, round_ratio
from aerowx.operators.encoding import label_dictionary
from aerowx.operators.profiling import quantiles

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def half_away(fr: Fraction, places: int) -> float:
    scaled = abs(fr) * 10 ** places
    q = int(scaled + Fraction(1, 2))
    return (-q if fr < 0 else q) / 10 ** places


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=300))
def test_round_ratio_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d")).collect()]
    assert got == [half_away(Fraction(n, d), 2) for n, d in pairs]


@SETTINGS
@given(st.lists(st.integers(0, 2400), min_size=1, max_size=200))
def test_hour_bucket_floors_to_the_hour(spark, clocks):
    df = spark.createDataFrame([(c,) for c in clocks], "t long")
    got = [r[0] for r in df.select(hhmm_floor_hour("t")).collect()]
    assert got == [c // 100 * 100 for c in clocks]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abcXYZ ", max_size=3)), min_size=1, max_size=60))
def test_label_codes_are_dense_and_follow_binary_order(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "s string").repartition(4)
    got = {r["label"]: r["code"] for r in label_dictionary(df, ["s"]).collect()}
    distinct = sorted({x for x in labels if x is not None}, key=lambda v: v.encode())
    assert got == {v: i for i, v in enumerate(distinct)}


@SETTINGS
@given(st.lists(st.integers(-500, 500), min_size=1, max_size=300), st.integers(1, 7))
def test_quantiles_do_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    ps = [0.1, 0.5, 0.9]
    a = [r["value"] for r in quantiles(df, ["x"], ps).collect()]
    b = [r["value"] for r in quantiles(df.repartition(parts), ["x"], ps).collect()]
    s = sorted(values)
    want = []
    for p in ps:
        pos = p * (len(s) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(s) - 1)
        want.append(s[lo] + (s[hi] - s[lo]) * (pos - lo))
    assert a == b
    assert all(abs(x - y) <= 1e-9 * max(1.0, abs(y)) for x, y in zip(a, want))


def test_storm_report_survives_repartitioning(spark):
    import os
    from aerowx.plans import etl_jobs
    from aerowx.plans.etl import clean, standardize_etl, top_city_filter, enrich
    from aerowx.plans.city_star import fact_flights, dim_airline
    from aerowx.plans.reports import storm_survival_rate
    from aerowx.sources import tables

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    base = [tuple(r) for r in etl_jobs.storm_survival_rate(spark, folder).collect()]
    shuffled = tables.flights(spark, folder).repartition(13, F.rand(7))
    std = standardize_etl(clean(top_city_filter(shuffled)))
    wide = enrich(std, etl_jobs.weather_feed(spark, folder))
    again = [tuple(r) for r in storm_survival_rate(fact_flights(wide), dim_airline(std)).collect()]
    assert again == base
