"""Quality-check jobs over the enriched flights: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerowx.plans import etl
from aerowx.plans import quality as qc
from aerowx.plans.etl_jobs import enriched_flights, standardized_flights_etl, weather_feed
from aerowx.plans.schema import FLIGHT_TEXT_COLUMNS
from aerowx.sources import tables


def join_row_conservation(spark: SparkSession, folder: str) -> DataFrame:
    std, weather = etl.beside_weather(standardized_flights_etl(spark, folder), weather_feed(spark, folder))
    after_origin = etl.join_origin_weather(std, weather, None)
    after_dest = etl.join_dest_weather(after_origin, weather, max_broadcast_rows=None)
    return qc.join_row_conservation(std, after_origin, after_dest)


def weather_null_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    return qc.weather_null_rate_check(enriched_flights(spark, folder))


def weather_range_check(spark: SparkSession, folder: str) -> DataFrame:
    return qc.weather_range_check(enriched_flights(spark, folder), qc.STRICT_BOUNDS)


def wide_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return qc.wide_schema_check(spark, enriched_flights(spark, folder))


def weather_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    return qc.weather_coverage_check(enriched_flights(spark, folder))


def mixed_type_check(spark: SparkSession, folder: str) -> DataFrame:
    return qc.mixed_type_check(tables.flights(spark, folder), FLIGHT_TEXT_COLUMNS)


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    std, weather = etl.beside_weather(standardized_flights_etl(spark, folder), weather_feed(spark, folder))
    after_origin = etl.join_origin_weather(std, weather, None)
    wide = etl.add_differences(etl.join_dest_weather(after_origin, weather, max_broadcast_rows=None),
                               etl.ETL_DIFFERENCES)
    return qc.validation_report(spark, std, after_origin, wide, weather)


def weather_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The weather export against the hourly table, site-hour by site-hour, per measure."""
    from aerowx.plans.reconcile import reconcile_weather_sources
    return reconcile_weather_sources(weather_feed(spark, folder), tables.weather_hourly(spark, folder))
