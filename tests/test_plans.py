"""Plan checks: no Python UDF, no cartesian product, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from aerowx.plans import elt_jobs, etl_jobs, profile_jobs, quality_jobs
from conftest import data_dir

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|PythonUDF|BatchEvalPython|ArrowEvalPython")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    etl_jobs.storm_survival_rate, etl_jobs.hub_resilience, etl_jobs.route_storm_delay_summary,
    etl_jobs.flights_weather_enrich, elt_jobs.gold_final_merged, profile_jobs.delay_kernel_density,
    profile_jobs.iqr_outlier_counts, quality_jobs.validation_report, quality_jobs.weather_source_reconciliation,
])
def test_no_cartesian_products_or_python(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not FORBIDDEN.search(text)


def test_report_scan_reads_only_needed_columns(spark):
    text = plan_text(etl_jobs.storm_survival_rate(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    flight_scans = [s for s in schemas if "origin_city" in s]
    assert flight_scans
    for s in flight_scans:
        assert "airline_dot" not in s and "cancellation_code" not in s and "distance" not in s


def test_flights_are_not_shuffled_on_the_enrichment_path(spark):
    text = plan_text(etl_jobs.flights_weather_enrich(spark, data_dir("sf0.001")))
    joins = re.findall(r"(\w+HashJoin|SortMergeJoin) (LeftOuter|LeftSemi|Inner)", text)
    assert joins and all(kind == "BroadcastHashJoin" for kind, _ in joins)


def test_broadcast_only_under_the_counted_bounds(spark):
    from aerowx.operators.joins import broadcast_if_small

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 1000).withColumnRenamed("id", "k")
        small = spark.range(0, 50).withColumnRenamed("id", "k")
        hinted = plan_text(big.join(broadcast_if_small(small, max_rows=100), "k"))
        assert "BroadcastHashJoin" in hinted
        too_many = plan_text(big.join(broadcast_if_small(small, max_rows=10), "k"))
        assert "BroadcastHashJoin" not in too_many
        too_wide = plan_text(big.join(broadcast_if_small(small, max_rows=100, max_bytes=100), "k"))
        assert "BroadcastHashJoin" not in too_wide
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
