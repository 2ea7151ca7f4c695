"""Types of text fields, where the first rows and later ones disagree."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerowx.sources import text


def _found(spark, late: dict[str, str]):
    rows = spark.range(0, text.FIRST_ROWS * 2, 1, 1)
    early = {"whole": "7", "number": "1.5", "day": "2021-01-02", "moment": "2021-01-02T03:04:05", "name": "Air A", "none": None}
    last = F.col("id") == text.FIRST_ROWS * 2 - 1
    fields = rows.select(*[F.when(last, late.get(c, v)).otherwise(v).cast("string").alias(c) for c, v in early.items()])
    return {r.column_name: (r.inferred_type, r.missing_count) for r in text.describe_fields(fields).collect()}


def test_last_row_counts_as_much_as_the_first(spark):
    assert _found(spark, {}) == {"whole": ("bigint", 0), "number": ("double", 0), "day": ("date", 0), "moment": ("timestamp_ntz", 0),
                                 "name": ("string", 0), "none": ("string", text.FIRST_ROWS * 2)}
    late = _found(spark, {"whole": "7.5", "number": "NA", "day": "2021-01-02T00:00:00", "name": "1", "none": "3"})
    assert {c: kind for c, (kind, _) in late.items()} == {"whole": "double", "number": "string", "day": "timestamp_ntz",
                                                           "moment": "timestamp_ntz", "name": "string", "none": "bigint"}


def test_every_row_is_tried_with_one_type_only(spark, monkeypatch):
    tried = []
    counts = text._fitting_counts
    monkeypatch.setattr(text, "_fitting_counts", lambda fields, kinds: tried.append(kinds) or counts(fields, kinds))
    _found(spark, {})
    assert len(tried) == 2 and all(len(kinds) <= 1 for kinds in tried[1].values())
