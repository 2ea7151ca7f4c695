"""Exported tables are computed once, and read back as written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerowx.plans import etl
from aerowx.plans.load_jobs import export_tables, warehouse_export
from conftest import data_dir


def test_a_table_is_written_without_being_kept(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "n bigint, s string")
    monkeypatch.setattr(type(rows), "persist", lambda *_: pytest.fail("the whole table is kept"))
    for fmt in ("parquet", "csv"):
        found = export_tables(spark, {"city": {"rows": rows, "none": rows.where("n > 5")}}, f"{scratch}/{fmt}", fmt).collect()
        assert [tuple(r) for r in found] == [("city", "rows", 3), ("city", "none", 0)]


def test_files_that_read_back_otherwise_are_refused(spark, scratch):
    # Comma-separated files cannot tell an empty text from a missing one.
    texts = spark.createDataFrame([("a", "")], "s string, t string").select("s", F.nullif("t", F.lit("b")).alias("t"))
    with pytest.raises(IOError, match="does not read back as written"):
        export_tables(spark, {"city": {"texts": texts}}, scratch, "csv")


def test_both_stars_share_the_cleaned_flights(spark, scratch, monkeypatch):
    calls, top_city_filter = [], etl.top_city_filter
    monkeypatch.setattr(etl, "top_city_filter", lambda *args, **given: calls.append(1) or top_city_filter(*args, **given))
    assert warehouse_export(spark, data_dir("sf0.001"), scratch).count() == 11
    assert len(calls) == 1
