"""End-to-end loads: the scripted city-star load and the layered airport-star load.

Both join flights and weather once and store the result, so the expensive
joins run once per load however many tables read them.
"""

from __future__ import annotations

import datetime
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerowx.functions.scalar import date_key
from aerowx.operators.keys import KeptKeys
from aerowx.operators.quality import foreign_key_violations, primary_key_violations
from aerowx.plans import airport_star, city_star, elt, etl
from aerowx.plans import quality as qc
from aerowx.plans.schema import ETL_LABEL_CODES
from aerowx.session import wide_row_steps
from aerowx.sources.feed import parse_weather_feed
from aerowx.sources.warehouse import NO_DAY, Warehouse, summary

CITY_STAR_ORDER = ["dim_airline", "dim_origin_city", "dim_dest_city", "dim_date", "fact_flights"]
AIRPORT_STAR_ORDER = ["dim_date", "dim_time", "dim_airline", "dim_airport", "dim_weather", "fact_flight"]
ELT_LAYERS = ["raw", "stg", "gold", "gold_star"]


class ConstraintViolation(RuntimeError):
    """A star failed a key constraint; nothing of it was published."""


def _city_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    dims = [("dim_airline", "airline_key"), ("dim_origin_city", "origin_city_key"),
            ("dim_dest_city", "dest_city_key"), ("dim_date", "date_key")]
    parts = [primary_key_violations(tables[t], k).select(F.lit(f"pk_{k}").alias("constraint_name"), "violations")
             for t, k in dims]
    parts += [foreign_key_violations(tables["fact_flights"], k, tables[t], k)
              .select(F.lit(f"fk_{k}").alias("constraint_name"), "violations") for t, k in dims]
    return reduce(DataFrame.unionByName, parts)


def _digests(rows: DataFrame, by: list[str]) -> DataFrame:
    """Tells apart any two sets of rows, for each group: their number and the sums of two row hashes, as ``value``.

    Hashes skip NULLs, so which columns are NULL goes into them as a number.
    Each hash is added up in halves, which stay within a long for two billion rows.
    """
    nulls = sum((F.col(c).isNull().cast("long") * (1 << i) for i, c in enumerate(rows.columns)), F.lit(0).cast("long"))
    hashed = rows.select(*by, F.xxhash64(nulls, *rows.columns).alias("__h")).select("*", F.xxhash64(F.lit(1), "__h").alias("__g"))
    sums = [F.sum(half).cast("string") for h in ("__h", "__g")
            for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    return hashed.groupBy(*by).agg(F.concat_ws("/", F.count(F.lit(1)).cast("string"), *sums).alias("value"))


def load_input(flights: DataFrame, feed_lines: DataFrame, labels: DataFrame, busiest: dict[str, DataFrame]) -> DataFrame:
    """What a city star depends on, as small comparable rows ``kind, name, value``.

    ``day`` rows hold a digest of each day's flights; ``weather`` one of all
    weather lines; ``city`` rows the busiest cities; ``label`` rows the codes.
    """
    days = _digests(flights, ["fl_date"]).select(
        F.lit("day").alias("kind"), F.coalesce(F.col("fl_date").cast("string"), F.lit("")).alias("name"), "value")
    weather = _digests(feed_lines, []).select(F.lit("weather").alias("kind"), F.lit("").alias("name"), "value")
    cities = [top.select(F.lit("city").alias("kind"), F.concat(F.lit(f"{c}/"), c).alias("name"), F.lit("").alias("value"))
              for c, top in busiest.items()]
    codes = labels.where(F.col("label").isNotNull() & F.col("column_name").isin([*ETL_LABEL_CODES])).select(
        F.lit("label").alias("kind"), F.concat("column_name", F.lit("/"), "label").alias("name"), F.col("code").cast("string").alias("value"))
    return reduce(DataFrame.unionByName, [days, weather, *cities, codes])


def changed_days(old: DataFrame, new: DataFrame) -> list[str] | None:
    """Days (``yyyy-MM-dd``, empty for none) whose flights differ; None if every day has to be written anew.

    That is so when the weather or a list of busiest cities differs, or when a
    label has another code than before.
    """
    old = old.withColumnRenamed("value", "before")
    differing = old.join(new, ["kind", "name"], "full").where(~F.col("before").eqNullSafe(F.col("value"))).collect()
    if any(r.kind in ("weather", "city") or (r.kind == "label" and r.before is not None and r.value is not None) for r in differing):
        return None
    return [r["name"] for r in differing if r.kind == "day"]


def _on_days(flights: DataFrame, days: list[str] | None) -> DataFrame:
    if days is None:
        return flights
    dated = F.col("fl_date").isin([datetime.date.fromisoformat(d) for d in days if d])
    return flights.where(dated | F.col("fl_date").isNull() if "" in days else dated)


def etl_city_star_load(spark: SparkSession, flights: DataFrame, feed_lines: DataFrame,
                       wh: Warehouse) -> DataFrame:
    """Filter, clean, standardize, join weather, validate and publish the city star.

    A city outside the city list fails the run before any table is written.
    The validation report is stored next to the star and never blocks it;
    the star's own key constraints do.  The five tables become visible
    together, with the load's ledger (:func:`_ledger`) and what the load
    depended on (:func:`load_input`).
    """
    with wide_row_steps(spark):
        _load_days(spark, flights, feed_lines, wh, None)
    return summary(spark, {name: wh.read_star("city_star", name) for name in CITY_STAR_ORDER})


def reload_city_star(spark: SparkSession, flights: DataFrame, feed_lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Brings the published city star up to date with ``flights``, writing only the days that changed.

    Returns the days of the fact: ``date_key``, ``row_count`` and whether the
    day was ``reloaded``.  The star then equals that of a full load.  Days that
    stay the same keep their files.  A star that was never published is loaded in
    full.
    """
    kept = wh.current_days("city_star", "fact_flights")
    before = wh.read_star("city_star", "load_input") if wh.current_version("city_star") else None
    with wide_row_steps(spark):
        now = _load_days(spark, flights, feed_lines, wh, before)
    found = spark.createDataFrame([(None if day == NO_DAY else int(day), kept.get(day) != version) for day, version in now.items()],
                                  "day bigint, reloaded boolean")
    days = wh.read_star("city_star", "fact_flights").groupBy("date_key").agg(F.count(F.lit(1)).alias("row_count"))
    return days.join(F.broadcast(found), F.col("date_key").eqNullSafe(F.col("day")), "left").select("date_key", "row_count", "reloaded")


def _load_days(spark: SparkSession, flights: DataFrame, feed_lines: DataFrame, wh: Warehouse,
               before: DataFrame | None) -> dict[str, str]:
    """Publishes the city star of ``flights``, keeping the stored days that equal those of the load ``before``."""
    rows = F.count(F.lit(1))
    busiest = etl.busiest_cities(flights)
    top = etl.top_city_filter(flights, busiest=busiest)
    cleaned = etl.clean(top)
    # Kept like the names: the flights of each day.
    names = etl.flight_names(cleaned)
    dates = cleaned.groupBy("fl_date").agg(rows.alias("clean")).persist(StorageLevel.MEMORY_AND_DISK)
    labels = etl.flight_labels(names)
    inputs = wh.write(load_input(flights, feed_lines, labels, busiest), "stage", "load_input")
    days = None if before is None else changed_days(before, inputs)
    kept = {} if days is None else wh.current_days("city_star", "fact_flights")
    if before is not None and days == []:
        return kept

    feed = wh.write(parse_weather_feed(feed_lines), "stage", "weather_feed")
    coded = etl.with_codes(names, labels)
    star = {"dim_airline": city_star.dim_airline(coded), "dim_origin_city": city_star.dim_origin_city(coded),
            "dim_dest_city": city_star.dim_dest_city(coded),
            "dim_date": city_star.dim_date(dates.withColumn("fl_date", date_key("fl_date")))}
    version, stored = wh.stage_star("city_star", star | {"load_input": inputs})

    # The flights are shuffled before they get their weather, while they are narrow.  What is counted while the fact is
    # written comes after that shuffle: a part of it that is run again for a lost executor would count twice.
    steps = {step: Observation(step) for step in ("standard", "origin", "wide")}
    std, weather = etl.beside_weather(etl.standardize_etl(etl.clean(_on_days(top, days)), dictionary=labels, names=names), feed, by_day=True)
    std = std.sortWithinPartitions("fl_date", "origin_cities_encode", "crs_dep_time").observe(steps["standard"], rows.alias("n0"))
    after_origin = etl.join_origin_weather(std, weather, None).observe(steps["origin"], rows.alias("n1"))
    wide = etl.add_differences(etl.join_dest_weather(after_origin, weather, max_broadcast_rows=None), etl.ETL_DIFFERENCES)
    fact, written = wh.stage_days("city_star", version, "fact_flights", city_star.fact_flights(
        wide.observe(steps["wide"], *qc.enriched_measures(wide))), "date_key")
    counts = {name: n for step in steps.values() for name, n in step.get.items()}
    wh.write(qc.observed_report(spark, counts, wide, feed), "stage", "validation_report")
    checks = _city_key_checks(stored | {"fact_flights": fact}).where(F.col("violations") > 0).collect()
    if checks:
        raise ConstraintViolation(f"city star key violations: {[tuple(r) for r in checks]}")
    counts |= {"lines": max(feed_lines.count() - 1, 0), "feed": feed.count(), "flights": _on_days(flights, days).count(),
               "top": _on_days(top, days).count(), "clean": _on_days(dates, days).agg(F.coalesce(F.sum("clean"), F.lit(0))).first()[0]}
    wh.stage_star("city_star", {"load_ledger": _ledger(spark, counts)}, version=version)
    changed = {NO_DAY if d == "" else d.replace("-", "") for d in days or []}
    present = {day: v for day, v in kept.items() if day not in changed} | written
    wh.publish_star("city_star", version, {"fact_flights": {"day": "date_key", "schema": fact.schema, "days": present}})
    names.unpersist()
    dates.unpersist()
    return present


def _ledger(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """What each step of a load took in and passed on, and missing and implausible weather: ``step, measure, column_name, value``."""
    passed = {"weather_feed": ("lines", "feed"), "top_city_filter": ("flights", "top"), "clean": ("top", "clean"),
              "standardize": ("clean", "n0"), "origin_weather": ("n0", "n1"), "dest_weather": ("n1", "n2"), "fact": ("n2", "n2")}
    rows = [(step, measure, None, counts[name]) for step, names in passed.items() for measure, name in zip(("rows_in", "rows_out"), names)]
    rows += [("dest_weather", "null_cells", c, counts[f"null{i}"]) for i, c in enumerate(qc.weather_columns())]
    rows += [("dest_weather", "out_of_range", c, counts[f"oor{i}"]) for i, c in enumerate(qc.report_bounds())]
    return spark.createDataFrame(rows, "step string, measure string, column_name string, value bigint")


def _raw_layer(spark: SparkSession, wh: Warehouse, flights, sites, weather) -> dict[str, DataFrame]:
    return {
        "flights_raw": wh.write(etl.top_city_filter(flights), "raw", "flights_raw"),
        "weather_location_raw": wh.write(sites, "raw", "weather_location_raw"),
        "weather_hourly_raw": wh.write(weather, "raw", "weather_hourly_raw"),
    }


def _stg_layer(spark: SparkSession, wh: Warehouse, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    cleaned = wh.write(etl.clean(raw["flights_raw"]), "stg", "flights_cleaned")
    return {
        "flights_cleaned": cleaned,
        "flights_standardized": wh.write(elt.standardize_elt(spark, cleaned, raw["weather_hourly_raw"]),
                                         "stg", "flights_standardized"),
        "weather_standardized": wh.write(elt.standardize_weather(raw["weather_hourly_raw"]),
                                         "stg", "weather_standardized"),
    }


def _gold_layer(spark: SparkSession, wh: Warehouse, stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    # Days are brought together here and stay so in every table made from this one, the fact included.
    merged = wh.write(elt.merge_gold(stg["flights_standardized"], stg["weather_standardized"], by_day=True),
                      "stg", "flights_weather_merged")
    gold = wh.write(merged, "gold", "final_merged")
    return {"final_merged": gold, "final_merged_star": wh.write(gold, "gold", "final_merged_star")}


def _kept_keys(wh: Warehouse) -> KeptKeys:
    """The keys that earlier loads gave, as published with the current star."""
    if wh.current_version("gold_star") is None:
        return KeptKeys({}, 1)
    stored = {key: wh.read_star("gold_star", f"given_{key}") for key, _ in airport_star.NATURAL_KEYS.values()}
    return KeptKeys(stored, wh.read_star("gold_star", "load_number").first()["load"] + 1)


def given_keys(wh: Warehouse) -> DataFrame:
    """Every numbered row of the published airport star: ``dimension, natural_key, surrogate_key, first_load``.

    ``first_load`` is the load that gave the key, counted from 1.  The parts
    of a natural key are joined by ``/``.
    """
    parts = []
    for table, (key, natural) in airport_star.NATURAL_KEYS.items():
        present = wh.read_star("gold_star", table).select(key)
        given = wh.read_star("gold_star", f"given_{key}").join(present, key, "left_semi")
        parts.append(given.select(F.lit(table.removeprefix("dim_")).alias("dimension"),
                                  F.concat_ws("/", *[F.col(c).cast("string") for c in natural]).alias("natural_key"),
                                  F.col(key).alias("surrogate_key"), "first_load"))
    return reduce(DataFrame.unionByName, parts)


def _publish_airport_star(spark: SparkSession, wh: Warehouse, gold: DataFrame,
                          weather_std: DataFrame, keep_keys: bool) -> dict[str, DataFrame]:
    keys = _kept_keys(wh) if keep_keys else KeptKeys({}, 1)
    tables = airport_star.airport_star(gold, weather_std, keys)
    # What a key stands for is published with the star that uses it, so the two never disagree.
    given = {f"given_{key}": rows for key, rows in keys.assigned.items()}
    given["load_number"] = spark.createDataFrame([(keys.load,)], "load int")
    version, stored = wh.stage_star("gold_star", {n: tables[n] for n in AIRPORT_STAR_ORDER} | given)
    stored = {n: stored[n] for n in AIRPORT_STAR_ORDER}
    checks = qc.star_constraints(stored)
    blocking = (checks.where((F.col("status") == "FAIL") & (F.col("table_name") != "dim_weather"))
                .collect())
    if blocking:
        raise ConstraintViolation(f"airport star not published: {[tuple(r) for r in blocking]}")
    wh.publish_star("gold_star", version)
    return stored


def elt_airport_star_load(spark: SparkSession, flights: DataFrame, sites: DataFrame,
                          weather: DataFrame, wh: Warehouse, stop_after: str | None = None,
                          resume: bool = False, keep_keys: bool = False) -> DataFrame | None:
    """Land raw tables, stage, publish gold and the six-table airport star.

    With ``resume`` the run starts from the last layer whose completion
    marker exists and skips the stages before it.  ``stop_after`` ends the
    run after storing that layer (as an interrupted run would) and returns
    None.  With ``keep_keys`` carriers, airports and weather hours keep the
    surrogate keys of the star published before; otherwise all are numbered
    anew.
    """
    with wide_row_steps(spark):
        return _load_layers(spark, flights, sites, weather, wh, stop_after, resume, keep_keys)


def _load_layers(spark: SparkSession, flights: DataFrame, sites: DataFrame, weather: DataFrame, wh: Warehouse,
                 stop_after: str | None, resume: bool, keep_keys: bool) -> DataFrame | None:
    run_id = uuid.uuid4().hex
    start = 0
    if resume:
        # Resume after the longest run of complete layers from the start;
        # a complete layer after an incomplete one belongs to an older run.
        for layer in ELT_LAYERS[:-1]:
            if not wh.is_complete(layer):
                break
            start += 1
    else:
        for layer in ELT_LAYERS[:-1]:
            wh.clear_mark(layer)
    raw = stg = gold = None
    if start <= 0:
        wh.clear_mark("raw")
        raw = _raw_layer(spark, wh, flights, sites, weather)
        wh.mark_complete("raw", run_id)
        if stop_after == "raw":
            return None
    if start <= 1:
        if raw is None:
            raw = {n: wh.read("raw", n) for n in ("flights_raw", "weather_location_raw", "weather_hourly_raw")}
        wh.clear_mark("stg")
        stg = _stg_layer(spark, wh, raw)
        wh.mark_complete("stg", run_id)
        if stop_after == "stg":
            return None
    if start <= 2:
        if stg is None:
            stg = {n: wh.read("stg", n) for n in ("flights_cleaned", "flights_standardized",
                                                  "weather_standardized")}
        wh.clear_mark("gold")
        gold = _gold_layer(spark, wh, stg)
        wh.mark_complete("gold", run_id)
        if stop_after == "gold":
            return None
    gold_star_src = gold["final_merged_star"] if gold else wh.read("gold", "final_merged_star")
    weather_std = stg["weather_standardized"] if stg else wh.read("stg", "weather_standardized")
    stored = _publish_airport_star(spark, wh, gold_star_src, weather_std, keep_keys)
    return summary(spark, stored)
