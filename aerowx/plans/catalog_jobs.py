"""All layers of both loads as named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerowx.plans import loads
from aerowx.plans.load_jobs import city_warehouse, etl_city_star_load
from aerowx.session import scratch_path
from aerowx.sources import tables
from aerowx.sources.catalog import NamedTables
from aerowx.sources.tables import FLIGHTS_DDL, WEATHER_HOURLY_DDL, WEATHER_SITES_DDL, schema_of
from aerowx.sources.warehouse import Warehouse

#: Columns and number of buckets of the weather that flights are joined to.
WEATHER_BUCKETS = (8, ["date", "location_id", "time_hour_minute"])
RAW = {"flights_raw": FLIGHTS_DDL, "weather_location_raw": WEATHER_SITES_DDL, "weather_hourly_raw": WEATHER_HOURLY_DDL}


def warehouse_tables_by_name(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Runs both loads and names their tables: ``namespace, table_name, row_count, column_count`` as read by name.

    Tables are named where they lie, those of a star in the folder of its
    version.  Only a star table whose days lie in several folders gets a copy,
    and so does the standardized weather, which is laid out for joins on date,
    site and hour.
    """
    city_store = city_warehouse(spark, folder, output and f"{output}/city-star")
    output = output or scratch_path(spark, "named-tables")
    named, store = NamedTables(spark, f"{output}/named"), Warehouse(spark, f"{output}/layers")
    etl_city_star_load(spark, folder, city_store.root)
    loads.elt_airport_star_load(spark, tables.flights(spark, folder), tables.weather_sites(spark, folder),
                                tables.weather_hourly(spark, folder), store)
    for table, ddl in RAW.items():
        named.refill("raw", table, store.read("raw", table), schema_of(ddl))
    named.publish("stg", "weather_cleaned", store.read("raw", "weather_hourly_raw"))
    named.publish("stg", "weather_standardized", store.read("stg", "weather_standardized"), WEATHER_BUCKETS)
    for layer, table in [("stg", "flights_cleaned"), ("stg", "flights_standardized"), ("stg", "flights_weather_merged"),
                         ("gold", "final_merged"), ("gold", "final_merged_star")]:
        named.register(layer, table, store.path(layer, table), store.read(layer, table).schema)
    stars = [("public", city_store, "city_star", loads.CITY_STAR_ORDER),
             ("gold_star", store, "gold_star", loads.AIRPORT_STAR_ORDER)]
    for namespace, warehouse, star, order in stars:
        for table in order:
            named.publish(namespace, table, warehouse.read_star(star, table), folder=warehouse.star_folder(star, table))
    found = [(namespace, table, spark.table(f"`{namespace}`.`{table}`")) for namespace, table in _names()]
    return spark.createDataFrame([(n, t, rows.count(), len(rows.columns)) for n, t, rows in found],
                                 "namespace string, table_name string, row_count bigint, column_count int")


def _names() -> list[tuple[str, str]]:
    staged = ["flights_cleaned", "weather_cleaned", "flights_standardized", "weather_standardized", "flights_weather_merged"]
    by_namespace = {"public": loads.CITY_STAR_ORDER, "raw": [*RAW], "stg": staged, "gold": ["final_merged", "final_merged_star"],
                    "gold_star": loads.AIRPORT_STAR_ORDER}
    return [(namespace, table) for namespace, names in by_namespace.items() for table in names]
