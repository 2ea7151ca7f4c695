"""Every job that has reference SQL returns the same rows as DuckDB running that SQL.

Run over the smallest scale and over the copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from aerowx.plans.reference_sql import reference_queries
from compare import duckdb_rows, rows_equal
from conftest import data_dir

JOB_MODULES = ["aerowx.plans.etl_jobs", "aerowx.plans.elt_jobs", "aerowx.plans.profile_jobs",
               "aerowx.plans.quality_jobs", "aerowx.plans.load_jobs", "aerowx.plans.star_jobs", "aerowx.streaming.jobs"]

# Query name -> job function name where the two differ.
JOB_NAMES = {
    "flights_top_city_filter": "top_city_flights",
    "flights_clean": "clean_flights",
    "flights_standardize_etl": "standardized_flights_etl",
    "flights_standardize_elt": "standardized_flights_elt",
    "weather_feed_parse": "weather_feed",
}


def job(name: str):
    fn = JOB_NAMES.get(name, name)
    for m in JOB_MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, fn):
            return getattr(mod, fn)
    raise KeyError(name)


SQL = reference_queries()


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = job(name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(folder, SQL[name])
    assert df.columns == cols
    ok, msg = rows_equal(got, want)
    assert ok, msg
