"""Late-departure risk: what drives flights to leave late, learned from what is known before departure."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.plans.etl_jobs import enriched_flights
from aerowx.session import scratch_path

#: Weather measures and the width of the bands that each is cut into.
LINEAR_BANDS = {"temperature_2m_c": 5, "surface_pressure_hpa": 10, "cloud_cover_percent": 20, "cloud_cover_low_percent": 20,
                "wind_speed_10m_kmh": 10, "wind_speed_100m_kmh": 15, "wind_gusts_10m_kmh": 15}
#: Measures that are mostly zero; their bands double in width.
DOUBLING_BANDS = ["precipitation_mm", "snowfall_cm"]
#: Flights that one task keeps in memory while the model is fitted.
TASK_FLIGHTS = 250_000
COPIED = ["fl_date", "airline_code", "fl_number", "origin", "dest", "crs_dep_time"]


def risk_factors() -> dict[str, Column]:
    """Schedule, carrier, route and weather of an enriched flight, each as the text of a band or label.

    No actual time, delay or delay cause takes part.  A missing value is a
    label of its own, so it drops no row.
    """
    day = F.try_to_date(F.col("fl_date").cast("string"), "yyyyMMdd")
    factors = {
        "month": F.month(day), "weekday": F.dayofweek(day),
        "dep_hour": F.floor(F.col("crs_dep_time") / 100), "arr_hour": F.floor(F.col("crs_arr_time") / 100),
        "carrier": F.col("airline_code"), "from": F.col("origin"), "to": F.col("dest"),
        "distance": F.floor(F.col("distance") / 500),
    }
    for end in ("origin", "dest"):
        factors[f"{end}_weather"] = F.col(f"{end}_weather_code_wmo_code")
        for name, width in LINEAR_BANDS.items():
            factors[f"{end}_{name}"] = F.floor(F.col(f"{end}_{name}") / width)
        for name in DOUBLING_BANDS:
            factors[f"{end}_{name}"] = F.ceil(F.log2(F.greatest(F.col(f"{end}_{name}"), F.lit(0)) * 4 + 1))
    return {name: F.coalesce(factor.cast("string"), F.lit("missing")) for name, factor in factors.items()}


def _spread(flights: DataFrame, per_task: int) -> DataFrame:
    """``flights`` in parts of about ``per_task`` rows or fewer; where one part could hold all, they stay as they are."""
    parts = -(-flights.count() // per_task)
    if parts <= 1:
        return flights
    return flights.repartition(max(parts, flights.sparkSession.sparkContext.defaultParallelism))


def late_departure_probability(flights: DataFrame) -> DataFrame:
    """Gives every operated flight of an enriched table its probability of leaving late.

    A logistic regression with one weight per band or label, fitted by Spark
    over all flights outside the holdout (flight numbers divisible by five).
    Labels are hashed to positions, so no dictionary is built or shipped and
    an unseen carrier or airport needs no special case.  ``flights`` is read
    several times and should be a stored table.  Repeated rows stay repeated;
    without a flight to learn from, every probability is one half.
    """
    rows = flights.where(F.col("cancelled") == 0).select(
        *COPIED, F.coalesce(F.col("fl_number") % 5 == 0, F.lit(False)).alias("holdout"),
        F.coalesce((F.col("dep_delay") > 0).cast("int"), F.lit(0)).alias("late"),
        F.struct(*[c.alias(n) for n, c in risk_factors().items()]).alias("factors"))
    names = list(risk_factors())
    hasher = FeatureHasher(inputCols=[f"factor_{n}" for n in names], outputCol="features", numFeatures=1 << 16)

    def hashed(of: DataFrame) -> DataFrame:
        return hasher.transform(of.select("*", *[F.col(f"factors.{n}").alias(f"factor_{n}") for n in names]))

    known = rows.where(~F.col("holdout")).select("late", "factors")
    if known.isEmpty():
        return rows.select(*COPIED, "holdout", "late", F.lit(0.5).alias("late_probability"))
    learner = LogisticRegression(labelCol="late", regParam=0.002, standardization=False, maxIter=50)
    # Stored and read again: a fitted model holds on to its session, which can't always be sent to the executors.
    path = scratch_path(flights.sparkSession, "delay-model")
    learner.fit(hashed(_spread(known, TASK_FLIGHTS)).select("features", "late")).save(path)
    return LogisticRegressionModel.load(path).transform(hashed(rows)).select(
        *COPIED, "holdout", "late", vector_to_array("probability")[1].alias("late_probability"))


def late_departure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Every operated flight between the top cities with its probability of leaving late."""
    path = scratch_path(spark, "enriched")
    enriched_flights(spark, folder).write.parquet(path)
    return late_departure_probability(spark.read.parquet(path))
