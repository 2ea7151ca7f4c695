"""Codes of flights and digests of their days; the flights are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerowx.operators.encoding import encode_combinations, label_encode
from aerowx.plans import elt, etl
from aerowx.plans.loads import _digests
from aerowx.plans.schema import CITY_LIST
from aerowx.sources.tables import FLIGHTS_DDL, WEATHER_HOURLY_DDL, column_names


def _flights(spark, names: list[tuple]):
    cols = column_names(FLIGHTS_DDL)
    given = ["airline", "airline_code", "origin", "dest", "origin_city", "dest_city"]
    return spark.createDataFrame([tuple(dict(zip(given, row)).get(c) for c in cols) for row in names], FLIGHTS_DDL)


def test_combinations_keep_nulls_and_repeats(spark):
    rows = spark.createDataFrame([("b", None, 1), ("a", "x", 2), ("a", "x", 2), (None, "x", 3), (None, None, 4)], "p string, q string, n int")
    out = encode_combinations(rows, ["p", "q"], lambda found: label_encode(found, {"p": "pc", "q": "qc"}))
    assert out.columns == ["p", "q", "n", "pc", "qc"]
    assert sorted(map(tuple, out.select("n", "pc", "qc").collect())) == [(1, 1, None), (2, 0, 0), (2, 0, 0), (3, None, 0), (4, None, None)]


def test_both_loads_code_the_same_flights(spark):
    a, b = CITY_LIST[:2]
    cleaned = etl.clean(_flights(spark, [("Air A", "AA", "AAA", "BBB", a, b), ("Air B", None, "BBB", "AAA", b, a)]))
    weather = spark.createDataFrame([], WEATHER_HOURLY_DDL)
    scripted, layered = etl.standardize_etl(cleaned), elt.standardize_elt(spark, cleaned, weather)
    assert sorted(map(tuple, scripted.select("airline_encode", "airline_code_encode", "origin_cities_encode").collect())) == [(0, 0, 0), (1, None, 1)]
    assert sorted(map(tuple, layered.select("airlines_encode", "origin_encode", "dest_encode").collect())) == [(0, 0, 1), (1, 1, 0)]


def test_digests_tell_changed_rows_apart(spark):
    def digest(*rows):
        return _digests(spark.createDataFrame(rows, "day int, a string, b string"), ["day"]).orderBy("day").collect()

    one = digest((1, "x", None), (2, "y", "z"))
    assert digest((2, "y", "z"), (1, "x", None)) == one
    assert digest((1, None, "x"), (2, "y", "z"))[0] != one[0]
    assert digest((1, "x", None), (1, "x", None), (2, "y", "z"))[0] != one[0]
    assert _digests(spark.createDataFrame([], "a string"), []).select(F.col("value").isNotNull()).first()[0]
