"""Runnable jobs of the scripted load and its reports: each takes (spark, folder).

``folder`` holds the source tables as ``<name>.parquet``.  Every job reads
the whole source tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.plans import city_star as cs
from aerowx.plans import etl, reports
from aerowx.plans.schema import CITY_FACT_VIEW, ENRICHED_VIEW
from aerowx.sources import tables
from aerowx.sources.feed import parse_weather_feed


def top_city_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flights between the ten busiest origin and destination cities."""
    return etl.top_city_filter(tables.flights(spark, folder))


def clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Top-city flights, cleaned (see :func:`aerowx.plans.etl.clean`)."""
    return etl.clean(top_city_flights(spark, folder))


def standardized_flights_etl(spark: SparkSession, folder: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Cleaned flights with date keys, label codes, city codes and integer measures.

    ``cleaned`` may give the flights of :func:`clean_flights` where they are stored already.
    """
    return etl.standardize_etl(clean_flights(spark, folder) if cleaned is None else cleaned)


def weather_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The semicolon weather export parsed into typed hourly rows."""
    return parse_weather_feed(tables.weather_feed_lines(spark, folder))


def enriched_flights(spark: SparkSession, folder: str, overnight_arrival: bool = False,
                     cleaned: DataFrame | None = None) -> DataFrame:
    """All 71 columns of the enriched flight table; ``cleaned`` as in :func:`standardized_flights_etl`."""
    return etl.enrich(standardized_flights_etl(spark, folder, cleaned), weather_feed(spark, folder),
                      overnight_arrival=overnight_arrival)


def flights_weather_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched flights, shown as the 24 key, weather and difference columns."""
    return enriched_flights(spark, folder).select(*ENRICHED_VIEW)


def overnight_arrival_weather_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`flights_weather_enrich`, destination weather on the arrival date."""
    return enriched_flights(spark, folder, overnight_arrival=True).select(*ENRICHED_VIEW)


def city_star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return cs.city_star(enriched_flights(spark, folder))


def city_dim_airline(spark: SparkSession, folder: str) -> DataFrame:
    return cs.dim_airline(standardized_flights_etl(spark, folder))


def city_dim_origin_city(spark: SparkSession, folder: str) -> DataFrame:
    return cs.dim_origin_city(standardized_flights_etl(spark, folder))


def city_dim_dest_city(spark: SparkSession, folder: str) -> DataFrame:
    return cs.dim_dest_city(standardized_flights_etl(spark, folder))


def city_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return cs.dim_date(standardized_flights_etl(spark, folder))


def city_fact_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The 61-column city fact, shown as its 21 key and headline columns."""
    return cs.fact_flights(enriched_flights(spark, folder)).select(*CITY_FACT_VIEW)


def _fact_and_dims(spark: SparkSession, folder: str):
    """The city fact and the frame its dimensions are built from.

    Dimension rows depend only on label columns of the standardized flights;
    the weather joins are left joins that can repeat a row but never add or
    remove a label, so the dimensions are taken from the standardized flights
    and their plan skips the weather joins.
    """
    std = standardized_flights_etl(spark, folder)
    weather = weather_feed(spark, folder)
    return cs.fact_flights(etl.enrich(std, weather)), std


def storm_survival_rate(spark: SparkSession, folder: str) -> DataFrame:
    fact, std = _fact_and_dims(spark, folder)
    return reports.storm_survival_rate(fact, cs.dim_airline(std))


def storm_survival_rate_flown(spark: SparkSession, folder: str) -> DataFrame:
    fact, std = _fact_and_dims(spark, folder)
    return reports.storm_survival_rate(fact, cs.dim_airline(std), flown_only=True)


def hub_resilience(spark: SparkSession, folder: str) -> DataFrame:
    fact, std = _fact_and_dims(spark, folder)
    return reports.hub_resilience(fact, cs.dim_origin_city(std))


def hub_city_classification(spark: SparkSession, folder: str) -> DataFrame:
    fact, std = _fact_and_dims(spark, folder)
    return reports.hub_city_classification(fact, cs.dim_origin_city(std))


def clear_sky_baseline(spark: SparkSession, folder: str) -> DataFrame:
    fact, std = _fact_and_dims(spark, folder)
    return reports.clear_sky_baseline(fact, cs.dim_airline(std))


def delay_by_weather_code(spark: SparkSession, folder: str) -> DataFrame:
    fact, _ = _fact_and_dims(spark, folder)
    return reports.delay_by_weather_code(fact)


def arrival_delay_by_cloud(spark: SparkSession, folder: str) -> DataFrame:
    fact, _ = _fact_and_dims(spark, folder)
    return reports.arrival_delay_by_cloud(fact)


def delay_by_temperature(spark: SparkSession, folder: str) -> DataFrame:
    fact, _ = _fact_and_dims(spark, folder)
    return reports.delay_by_temperature(fact)


def snow_impact_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    fact, std = _fact_and_dims(spark, folder)
    return reports.snow_impact_by_airline(fact, cs.dim_airline(std))


def delay_by_rain(spark: SparkSession, folder: str) -> DataFrame:
    fact, _ = _fact_and_dims(spark, folder)
    return reports.delay_by_rain(fact)


def route_storm_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    fact, std = _fact_and_dims(spark, folder)
    return reports.route_storm_delay_summary(fact, cs.dim_origin_city(std), cs.dim_dest_city(std))


def airline_monthly_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    fact, std = _fact_and_dims(spark, folder)
    return reports.airline_monthly_punctuality(fact, cs.dim_airline(std))


def daily_city_disruption(spark: SparkSession, folder: str) -> DataFrame:
    fact, std = _fact_and_dims(spark, folder)
    return reports.daily_city_disruption(fact, cs.dim_origin_city(std))


def weather_delta_risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weather_delta_risk_bands(enriched_flights(spark, folder))


def weather_delayed_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Top-city flights with a weather-caused delay, in a 21-column view."""
    cols = ["fl_date", "airline", "origin_city", "dest_city", "crs_dep_time", "dep_time",
            "dep_delay", "taxi_out", "wheels_off", "wheels_on", "taxi_in", "crs_arr_time",
            "arr_time", "arr_delay", "air_time", "cancelled", "delay_due_carrier",
            "delay_due_weather", "delay_due_nas", "delay_due_security", "delay_due_late_aircraft"]
    return top_city_flights(spark, folder).where(F.col("delay_due_weather") > 0).select(*cols)


def weather_delay_share_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    fact, std = _fact_and_dims(spark, folder)
    return reports.weather_delay_share_by_airline(fact, cs.dim_airline(std))
