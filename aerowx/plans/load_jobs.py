"""Load, landing and export jobs: each takes (spark, folder) and returns a DataFrame.

Jobs that store tables write under ``output`` when given, otherwise under a
fresh folder inside the session's shared checkpoint location.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerowx.functions.scalar import round_ratio
from aerowx.operators.joins import broadcast_if_small
from aerowx.operators.quality import null_counts
from aerowx.plans import airport_star, city_star, elt, etl, loads
from aerowx.plans.etl_jobs import clean_flights, enriched_flights
from aerowx.session import checkpoint_dir, reliable_checkpoint, scratch_path, wide_row_steps
from aerowx.sources import tables
from aerowx.sources.tables import FLIGHTS_DDL, table_path
from aerowx.sources.text import load_inferred_csv, load_typed_csv, write_csv
from aerowx.sources.warehouse import Warehouse

SOURCE_TABLES = ["flights_raw", "weather_hourly", "weather_sites", "weather_feed_lines"]


def _warehouse(spark: SparkSession, output: str | None, purpose: str) -> Warehouse:
    return Warehouse(spark, output or scratch_path(spark, purpose))


def city_warehouse(spark: SparkSession, folder: str, output: str | None = None) -> Warehouse:
    """Where the city star of the tables in ``folder`` is kept: ``output``, or one place for each such folder."""
    place = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return Warehouse(spark, output or f"{checkpoint_dir(spark).rstrip('/')}/city-star-{place}")


def etl_city_star_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    wh = city_warehouse(spark, folder, output)
    return loads.etl_city_star_load(spark, tables.flights(spark, folder),
                                    tables.weather_feed_lines(spark, folder), wh)


def elt_airport_star_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    wh = _warehouse(spark, output, "airport-star")
    return loads.elt_airport_star_load(spark, tables.flights(spark, folder),
                                       tables.weather_sites(spark, folder),
                                       tables.weather_hourly(spark, folder), wh)


def elt_resume_from_stored_layer(spark: SparkSession, folder: str, output: str | None = None,
                                 stopped_after: str = "stg") -> DataFrame:
    """A layered load stopped after ``stopped_after``, then restarted from its stored layers."""
    wh = _warehouse(spark, output, "airport-star-resume")
    inputs = (tables.flights(spark, folder), tables.weather_sites(spark, folder),
              tables.weather_hourly(spark, folder))
    loads.elt_airport_star_load(spark, *inputs, wh, stop_after=stopped_after)
    return loads.elt_airport_star_load(spark, *inputs, wh, resume=True)


def flights_typed_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes the flights as comma-separated text, then loads them back into declared types."""
    path = output or scratch_path(spark, "flights-csv")
    write_csv(tables.flights(spark, folder), path)
    return load_typed_csv(spark, path, FLIGHTS_DDL)


def load_source_files(spark: SparkSession, paths: dict[str, str], wh: Warehouse) -> DataFrame:
    """Lands comma-separated source files as they come, with column types found from their content.

    ``paths`` maps each table to its folder of files.  The rows are stored in
    the ``source`` layer; the result tells what was found:
    ``table_name, column_name, inferred_type, row_count, missing_count``.
    """
    parts = []
    for name, path in paths.items():
        rows, found = load_inferred_csv(spark, path)
        wh.write(rows, "source", name)
        parts.append(found.select(F.lit(name).alias("table_name"), *found.columns))
    return reduce(DataFrame.unionByName, parts)


def land_weather_hourly(weather: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits hourly weather into rows that keep their key unique and a quarantine.

    A row lands when its (location_id, time) occurs exactly once and its site
    is known.  Every copy of a repeated key, and every row of an unknown site,
    goes to quarantine with a reason.  Key counts are a partial-then-final
    aggregation joined back on the key.
    """
    counts = weather.groupBy("location_id", "time").agg(F.count(F.lit(1)).alias("__copies"))
    known = broadcast_if_small(sites.select(F.col("location_id").alias("__site")).distinct())
    tagged = (weather.join(counts, ["location_id", "time"], "left")
              .join(known, F.col("location_id") == F.col("__site"), "left"))
    reason = (F.when(F.col("__copies") > 1, F.lit("repeated_key"))
              .when(F.col("__site").isNull(), F.lit("unknown_site")))
    tagged = tagged.withColumn("reason", reason)
    cols = weather.columns
    landed = tagged.where(F.col("reason").isNull()).select(*cols)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return landed, quarantine


def weather_hourly_land(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    wh = _warehouse(spark, output, "weather-land")
    sites = wh.load_table(tables.weather_sites(spark, folder), "raw", "weather_location_raw",
                          primary_key="location_id")
    landed, quarantine = land_weather_hourly(tables.weather_hourly(spark, folder), sites)
    wh.write(quarantine, "raw", "weather_hourly_quarantine")
    return wh.write(landed, "raw", "weather_hourly_raw")


def source_ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and stored bytes of each source table.

    Sizes come from the list of files, so a file without rows counts too; the
    rows are counted from the files' footers.
    """
    parts = []
    for name in SOURCE_TABLES:
        path = table_path(folder, name)
        df = spark.read.parquet(path)
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).agg(
            F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("file_bytes"))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).join(files).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"), "file_bytes"))
    return reduce(DataFrame.unionByName, parts)


def table_metadata(schema_name: str, named: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type, rows, missing count and percent (4 decimals)."""
    parts = []
    for name, df in named.items():
        types = {f.name: f.dataType.simpleString().lower() for f in df.schema.fields}
        counts = null_counts(df, df.columns)
        type_of = None
        for c, t in types.items():
            cond = F.col("column") == c
            type_of = F.when(cond, F.lit(t)) if type_of is None else type_of.when(cond, F.lit(t))
        parts.append(counts.select(
            F.lit(schema_name).alias("table_schema"), F.lit(name).alias("table_name"),
            F.col("column").alias("column_name"), type_of.alias("data_type"),
            F.col("rows").cast("long").alias("row_count"),
            F.col("null_count").cast("long").alias("missing_count"),
            F.coalesce(round_ratio(F.col("null_count") * 100, F.col("rows"), 4), F.lit(0.0))
            .alias("missing_pct")))
    return reduce(DataFrame.unionByName, parts)


def raw_table_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return table_metadata("raw", {
        "flights_raw": etl.top_city_filter(tables.flights(spark, folder)),
        "weather_location_raw": tables.weather_sites(spark, folder),
        "weather_hourly_raw": tables.weather_hourly(spark, folder),
    })


def _fingerprint(df: DataFrame) -> list[Column]:
    h = F.xxhash64(*[F.col(c) for c in sorted(df.columns)]).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).alias("h")]


def table_fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-independent sum of row hashes, in one pass."""
    row = df.agg(*_fingerprint(df)).first()
    return int(row["n"]), int(row["h"])


def export_tables(spark: SparkSession, stars: dict[str, dict[str, DataFrame]], output: str,
                  fmt: str = "parquet") -> DataFrame:
    """Writes each star table to ``<output>/<star>/<table>`` and checks what reads back.

    A table counts as exported only when the files read back with the same
    rows: same row count and same sum of row hashes.  Those of the table are
    taken while it is written, so it is neither kept nor computed again.  A
    mismatch raises.
    """
    rows = []
    for star, tabs in stars.items():
        for name, df in tabs.items():
            path = f"{output.rstrip('/')}/{star}/{name}"
            seen = Observation()
            writer = df.observe(seen, *_fingerprint(df)).write.mode("overwrite").format(fmt)
            reader = spark.read.format(fmt)
            if fmt == "csv":
                writer = writer.option("header", True)
                reader = reader.option("header", True).schema(df.schema)
            writer.save(path)
            back = reader.load(path).select(*df.columns)
            written, read = (int(seen.get["n"]), int(seen.get["h"])), table_fingerprint(back)
            if written != read:
                raise IOError(f"{star}.{name} does not read back as written: {written} vs {read}")
            rows.append((star, name, read[0]))
    return spark.createDataFrame(rows, "star string, table_name string, row_count bigint")


def warehouse_export(spark: SparkSession, folder: str, output: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Builds both stars from the sources and exports all eleven tables."""
    with wide_row_steps(spark):
        return _export_stars(spark, folder, output, fmt)


def _export_stars(spark: SparkSession, folder: str, output: str | None, fmt: str) -> DataFrame:
    out = output or scratch_path(spark, "export")
    # Both stars start from the same cleaned flights, so the raw ones are filtered and cleaned once.
    cleaned = reliable_checkpoint(clean_flights(spark, folder))
    wide = Warehouse(spark, out).write(enriched_flights(spark, folder, cleaned=cleaned), "_work", "enriched_flights")
    city = city_star.city_star(wide)
    gold = Warehouse(spark, out).write(elt.merge_gold(
        elt.standardize_elt(spark, cleaned, tables.weather_hourly(spark, folder)),
        elt.standardize_weather(tables.weather_hourly(spark, folder))), "_work", "gold")
    airport = airport_star.airport_star(gold, elt.standardize_weather(tables.weather_hourly(spark, folder)))
    return export_tables(spark, {"city": city, "airport": airport}, out, fmt)


def weather_hourly_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly weather rows set aside at landing, with the reason for each."""
    _, quarantine = land_weather_hourly(tables.weather_hourly(spark, folder), tables.weather_sites(spark, folder))
    return quarantine


def city_star_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The delay and cancellation reports over a city star already published under ``root``.

    This is how the reports run in production: the load writes the star
    once, the weather reports share one pass over the fact, and each other
    report reads only the columns it needs plus the small dimensions.
    """
    from aerowx.plans import reports

    wh = Warehouse(spark, root)
    star = {table: wh.read_star("city_star", table) for table in loads.CITY_STAR_ORDER}
    fact, airline, origin = star["fact_flights"], star["dim_airline"], star["dim_origin_city"]
    return reports.weather_reports(star) | {
        "storm_survival_rate_flown": reports.storm_survival_rate(fact, airline, flown_only=True),
        "hub_city_classification": reports.hub_city_classification(fact, origin),
        "route_storm_delay_summary": reports.route_storm_delay_summary(fact, origin, star["dim_dest_city"]),
        "airline_monthly_punctuality": reports.airline_monthly_punctuality(fact, airline),
        "daily_city_disruption": reports.daily_city_disruption(fact, origin),
        "weather_delay_share_by_airline": reports.weather_delay_share_by_airline(fact, airline),
    }
