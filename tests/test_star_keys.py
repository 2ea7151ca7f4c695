"""Foreign keys of a table are checked together, in one pass over it."""

from __future__ import annotations

import re

from aerowx.operators.quality import foreign_key_violations, foreign_keys_violations
from test_plans import plan_text


def test_several_keys_are_checked_as_each_alone(spark, scratch):
    rows = [(1, 10, 5, None), (1, 10, 5, None), (9, None, 5, None), (9, 11, 6, None), (None, 12, 7, None)]
    spark.createDataFrame(rows, "a bigint, b int, c bigint, d int").write.parquet(f"{scratch}/child")
    child = spark.read.parquet(f"{scratch}/child")
    parent = spark.createDataFrame([(1, 10), (1, 11), (None, None)], "k bigint, n int")
    keys = {"a": (parent, "k"), "b": (parent, "n"), "c": (parent, "k"), "d": (parent.limit(0), "n")}
    found = foreign_keys_violations(child, keys)
    assert found.dtypes == [("column", "string"), ("violations", "bigint")]
    expected = {c: foreign_key_violations(child, c, *of).first()["violations"] for c, of in keys.items()}
    assert {r["column"]: r["violations"] for r in found.collect()} == expected == {"a": 2, "b": 1, "c": 5, "d": 0}
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan_text(found), re.M)) == 1
    assert {r["violations"] for r in foreign_keys_violations(child.limit(0), keys).collect()} == {0}
