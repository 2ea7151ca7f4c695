"""The late-departure model on small rows and on held-out flights of the stored tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from aerowx.plans import delay_risk
from conftest import data_dir

WEATHER = [f"{end}_{name}" for end in ("origin", "dest")
           for name in ["weather_code_wmo_code", *delay_risk.LINEAR_BANDS, *delay_risk.DOUBLING_BANDS]]


def flights(spark, rows):
    """Enriched flights from (number, delay, precipitation at origin, carrier); all else is missing."""
    df = spark.createDataFrame(rows, "fl_number long, dep_delay long, origin_precipitation_mm double, airline_code string")
    rest = {c: F.lit(None).cast("double") for c in WEATHER if c != "origin_precipitation_mm"}
    return df.withColumns(rest | {c: F.lit(None).cast("string") for c in ("origin", "dest")} | {
        "fl_date": F.lit(20230105), "crs_dep_time": F.lit(905), "crs_arr_time": F.lit(None).cast("long"),
        "distance": F.lit(300), "cancelled": F.when(F.col("fl_number") == 9999, 1).otherwise(0)})


def test_rain_that_delays_is_learned(spark):
    draw = random.Random(4)
    rows = [(n, 12 if draw.random() < (0.9 if n % 3 else 0.2) else -3, 6.0 if n % 3 else 0.0, "AX") for n in range(1500)]
    odd = [(None, None, None, None), (9999, 5, 1.0, "AX"), (7, 3, 6.0, "unseen"), (7, 3, 6.0, "unseen")]
    found = delay_risk.late_departure_probability(flights(spark, rows + odd)).collect()
    assert len(found) == 1503  # the cancelled flight goes, repeated rows and missing values stay
    assert all(r.holdout == (r.fl_number is not None and r.fl_number % 5 == 0) for r in found)
    by_number = {r.fl_number: r for r in found}
    assert by_number[None].late == 0 and 0 <= by_number[None].late_probability <= 1
    for number, share in ((5, 0.9), (15, 0.2)):
        assert by_number[number].late_probability == pytest.approx(share, abs=0.08)


def test_nothing_to_learn_from(spark):
    assert delay_risk.late_departure_probability(flights(spark, [(9999, 1, 0.0, "AX")])).collect() == []
    held_out = delay_risk.late_departure_probability(flights(spark, [(5, 1, 0.0, "AX"), (10, 0, None, None)])).collect()
    assert [r.late_probability for r in held_out] == [0.5, 0.5]
    always = delay_risk.late_departure_probability(flights(spark, [(1, 8, 0.0, "AX"), (5, 0, 0.0, "AX")])).collect()
    assert [r.late_probability for r in always] == [1.0, 1.0]


def test_held_out_flights_are_predicted_better_than_by_their_mean(spark):
    unseen = delay_risk.late_departure_risk(spark, data_dir("sf0.01")).where("holdout")
    error = F.avg(F.pow(F.col("late_probability") - F.col("late"), F.lit(2)))
    n, share, squared = unseen.agg(F.count(F.lit(1)), F.avg("late"), error).first()
    assert n >= 1000 and squared <= 0.97 * share * (1 - share)


def test_model_is_used_in_a_session_that_observed_counts(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    assert len(delay_risk.late_departure_probability(flights(spark, [(1, 8, 0.0, "AX"), (2, -1, 1.0, "BX")])).collect()) == 2


def test_parts_of_the_training_rows_stay_small(spark):
    rows = delay_risk._spread(spark.range(0, 40_000, 1, 1), 1000)
    assert rows.count() == 40_000 and max(map(len, rows.rdd.glom().collect())) <= 1100
