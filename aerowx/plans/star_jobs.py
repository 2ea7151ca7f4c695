"""Jobs over the facts of both stars: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.plans import city_star, reports
from aerowx.plans.elt_jobs import airport_fact_flight
from aerowx.plans.etl_jobs import enriched_flights, weather_feed
from aerowx.plans.load_jobs import city_warehouse, etl_city_star_load
from aerowx.plans.loads import CITY_STAR_ORDER

WEATHER = ["temperature_2m_c", "precipitation_mm", "rain_mm", "snowfall_cm", "surface_pressure_hpa",
           "cloud_cover_percent", "cloud_cover_low_percent", "wind_speed_10m_kmh", "wind_speed_100m_kmh",
           "wind_gusts_10m_kmh"]
DIFFERENCES = ["temp_2m_c_diff", "surface_pressure_hpa_diff", "wind_speed_10m_kmh_diff", "wind_speed_100m_kmh_diff",
               "dest_cloud_cover_diff"]
WEATHER_COLUMNS = [f"{side}_{name}" for side in ("origin", "dest") for name in WEATHER] + DIFFERENCES

#: What both facts hold of a flight, beside its date.
FLIGHT = ["dot_code", "fl_number", "crs_dep_time", "crs_arr_time", "dep_time", "dep_delay", "taxi_out", "wheels_off",
          "wheels_on", "taxi_in", "arr_time", "arr_delay", "air_time", "elapsed_time", "cancelled", "diverted",
          "crs_elapsed_time", "distance", "delay_due_carrier", "delay_due_weather", "delay_due_nas", "delay_due_security",
          "delay_due_late_aircraft"]


def correlations(fact: DataFrame, weather: list[str]) -> DataFrame:
    """Pearson correlation of each weather column with delays, taxi-out time and cancellation.

    Delays and taxi-out time count for flights that were not cancelled only,
    since cancelled ones carry zeros there.  The correlation is NULL where
    fewer than two pairs, or a single value on either side, leave it undefined.
    One pass, aggregated before the shuffle to a row per weather column.
    """
    flown = F.col("cancelled") == 0
    outcomes = {name: F.when(flown, F.col(name)).cast("double") for name in ("dep_delay", "taxi_out", "arr_delay")}
    outcomes["cancelled"] = F.col("cancelled").cast("double")
    long = fact.select(*[c.alias(f"y_{n}") for n, c in outcomes.items()], F.explode(F.array(*[
        F.struct(F.lit(w).alias("weather_column"), F.col(w).cast("double").alias("x")) for w in weather])).alias("w")
        ).select("w.*", *[f"y_{n}" for n in outcomes])

    def measured(name: str):
        y = F.when(F.col("x").isNotNull(), F.col(f"y_{name}"))
        x = F.when(F.col(f"y_{name}").isNotNull(), F.col("x"))
        together = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        defined = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return F.struct(F.lit(name).alias("outcome"), F.count(x).alias("pairs"),
                        F.when(defined, F.greatest(F.least(together, F.lit(1.0)), F.lit(-1.0))).alias("correlation"))

    found = long.groupBy("weather_column").agg(F.array(*map(measured, outcomes)).alias("found"))
    every = fact.sparkSession.createDataFrame([(w, n) for w in weather for n in outcomes], "weather_column string, outcome string")
    return every.join(found.select("weather_column", F.inline("found")), ["weather_column", "outcome"], "left").select(
        "weather_column", "outcome", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "correlation")


def reconcile(city: DataFrame, airport: DataFrame, flight: list[str]) -> DataFrame:
    """Per day, the rows and distinct flights of two facts and the flights that only one of them holds.

    A flight is a distinct combination of ``date_key`` and the ``flight``
    columns, NULLs being equal, so repeated rows count as one flight.
    """
    def side(fact: DataFrame, city_rows: int) -> DataFrame:
        return fact.select(F.col("date_key").cast("long").alias("date_key"), *[F.col(c).cast("double").alias(c) for c in flight],
                           F.lit(city_rows).alias("city"), F.lit(1 - city_rows).alias("airport"))

    flights = side(city, 1).union(side(airport, 0)).groupBy("date_key", *flight).agg(
        F.sum("city").alias("city"), F.sum("airport").alias("airport"))
    return flights.groupBy("date_key").agg(
        F.sum("city").alias("city_rows"), F.sum("airport").alias("airport_rows"),
        F.count_if(F.col("city") > 0).alias("city_flights"), F.count_if(F.col("airport") > 0).alias("airport_flights"),
        F.count_if(F.col("airport") == 0).alias("only_city"), F.count_if(F.col("city") == 0).alias("only_airport"))


def report_values(name: str, report: DataFrame) -> DataFrame:
    """A report as one row per group and number; its first column names the group, other text is left out."""
    label, *rest = report.dtypes
    numbers = [column for column, kind in rest if kind != "string"]
    return report.select(F.lit(name).alias("report"), F.col(label[0]).cast("string").alias("group_label"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numbers])))


def published_city_star(spark: SparkSession, folder: str, output: str | None = None) -> dict[str, DataFrame]:
    """The tables of the city star as last published for ``folder``; the scripted load runs once if there is none.

    Later loads alone change it: a raw table that has changed since has no effect.
    """
    store = city_warehouse(spark, folder, output)
    if store.current_version("city_star") is None:
        etl_city_star_load(spark, folder, output)
    return {table: store.read_star("city_star", table) for table in [*CITY_STAR_ORDER, "load_ledger"]}


def city_star_reports_from_store(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The values of the eight weather reports, read from the published city star in ``output``."""
    star = published_city_star(spark, folder, output)
    return reduce(DataFrame.union, [report_values(n, r) for n, r in reports.weather_reports(star).items()])


def delay_dashboard_cube(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Punctuality for every combination of airline, origin city, month and rain, from the published city star."""
    return reports.delay_dashboard_cube(published_city_star(spark, folder, output))


def storm_recovery_curve(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """How long storms keep disturbing departures, from the published city star and the weather export."""
    star = published_city_star(spark, folder, output)
    return reports.storm_recovery_curve(star["fact_flights"], star["dim_origin_city"], weather_feed(spark, folder))


def airline_weather_adjusted_delay(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Airlines compared under the same circumstances, from the published city star."""
    star = published_city_star(spark, folder, output)
    return reports.airline_weather_adjusted_delay(star["fact_flights"], star["dim_airline"])


def etl_load_ledger(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Loads the city star and returns the ledger stored with it."""
    etl_city_star_load(spark, folder, output)
    return city_warehouse(spark, folder, output).read_star("city_star", "load_ledger")


def weather_performance_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How weather at both ends of a flight goes along with delays, taxi-out time and cancellation."""
    return correlations(city_star.fact_flights(enriched_flights(spark, folder)), WEATHER_COLUMNS)


def star_flight_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Day by day, whether the city star and the airport star hold the same flights."""
    return reconcile(city_star.fact_flights(enriched_flights(spark, folder)), airport_fact_flight(spark, folder), FLIGHT)
