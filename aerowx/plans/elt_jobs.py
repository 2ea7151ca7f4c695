"""Runnable jobs of the layered load: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerowx.plans import airport_star as star
from aerowx.plans import elt
from aerowx.plans.etl_jobs import clean_flights
from aerowx.plans.quality import star_constraints
from aerowx.plans.schema import GOLD_VIEW
from aerowx.session import reliable_checkpoint
from aerowx.sources import tables


def city_site_positional_map(spark: SparkSession, folder: str) -> DataFrame:
    return elt.city_site_map(spark, tables.weather_hourly(spark, folder))


def standardized_flights_elt(spark: SparkSession, folder: str) -> DataFrame:
    return elt.standardize_elt(spark, clean_flights(spark, folder), tables.weather_hourly(spark, folder))


def weather_standardize(spark: SparkSession, folder: str) -> DataFrame:
    return elt.standardize_weather(tables.weather_hourly(spark, folder))


def gold_table(spark: SparkSession, folder: str) -> DataFrame:
    """The full gold enriched table of the layered load."""
    return elt.merge_gold(standardized_flights_elt(spark, folder), weather_standardize(spark, folder))


def gold_final_merged(spark: SparkSession, folder: str) -> DataFrame:
    return gold_table(spark, folder).select(*GOLD_VIEW)


def airport_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_date(gold_table(spark, folder))


def airport_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_time(gold_table(spark, folder))


def airport_dim_airline(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_airline(gold_table(spark, folder))


def airport_dim_airport(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_airport(gold_table(spark, folder))


def airport_dim_weather(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_weather(weather_standardize(spark, folder))


def airport_star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six airport-star tables; the gold table is materialised once and read by all of them."""
    gold = reliable_checkpoint(gold_table(spark, folder))
    return star.airport_star(gold, weather_standardize(spark, folder))


def airport_fact_flight(spark: SparkSession, folder: str) -> DataFrame:
    return airport_star_tables(spark, folder)["fact_flight"]


def star_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    return star_constraints(airport_star_tables(spark, folder))


def airline_code_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier codes seen with more than one airline name in the gold table."""
    return star.airline_codes_with_several_names(gold_table(spark, folder))
