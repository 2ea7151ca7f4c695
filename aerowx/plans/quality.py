"""Quality checks of the enriched flights, their weather and the airport star.

Every check returns rows; none blocks a load by itself.  The loads decide
what blocks (the airport star's key constraints do, the validation report
never does).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions.scalar import numeric_like
from aerowx.operators import quality as q
from aerowx.plans.schema import ETL_DIFFERENCES
from aerowx.sources.feed import FEED_FIELDS, FEED_MEASURES

# Physical bounds (inclusive) of weather measures, each applied to origin_ and dest_.
STRICT_BOUNDS = {
    "temperature_2m_c": (-35, 60),
    "precipitation_mm": (0, 500),
    "wind_speed_10m_kmh": (0, 200),
    "cloud_cover_percent": (0, 100),
    "surface_pressure_hpa": (800, 1050),
}

# Wider bounds used by the validation report.
REPORT_BOUNDS = {
    "temperature_2m_c": (-50, 60),
    "precipitation_mm": (0, 2000),
    "wind_speed_10m_kmh": (0, 300),
    "cloud_cover_percent": (0, 100),
    "surface_pressure_hpa": (800, 1100),
}

NULL_RATE_LIMIT_PCT = 5.0


def enriched_schema() -> list[tuple[str, str]]:
    """Column names and Spark types of the 71-column enriched flight table."""
    text = {"airline", "airline_code", "origin", "origin_city", "dest", "dest_city"}
    flight_cols = ["fl_date", "airline", "airline_code", "dot_code", "fl_number", "origin",
                   "origin_city", "dest", "dest_city", "crs_dep_time", "crs_dep_time_rounded",
                   "dep_time", "dep_delay", "taxi_out", "wheels_off", "wheels_on", "taxi_in",
                   "crs_arr_time", "crs_arr_time_rounded", "arr_time", "arr_delay", "cancelled",
                   "diverted", "crs_elapsed_time", "elapsed_time", "air_time", "distance",
                   "delay_due_carrier", "delay_due_weather", "delay_due_nas", "delay_due_security",
                   "delay_due_late_aircraft", "airline_encode", "airline_code_encode",
                   "origin_encode", "dest_encode", "origin_cities_encode", "dest_cities_encode"]
    out = [(c, "string" if c in text else "bigint") for c in flight_cols]
    feed_types = dict(FEED_FIELDS)
    for side in ("origin_", "dest_"):
        out.append((side + "time", "string"))
        out += [(side + m, feed_types[m]) for m in FEED_MEASURES]
    out += [(name, "bigint" if name == "dest_cloud_cover_diff" else "double")
            for name, _, _ in ETL_DIFFERENCES]
    return out


def weather_columns() -> list[str]:
    return ["origin_time", "dest_time"] + [s + m for s in ("origin_", "dest_") for m in FEED_MEASURES]


def join_row_conservation(standardized: DataFrame, after_origin: DataFrame,
                          after_dest: DataFrame, counted: bool = False) -> DataFrame:
    """Row counts before and after each weather join: more rows WARNING, fewer ERROR.

    With ``counted`` the last frame is already a one-row count (column ``n2``).
    """
    last = (after_dest.select(F.col("n2").alias("n")) if counted
            else after_dest.agg(F.count(F.lit(1)).alias("n")))
    counts = (standardized.agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit(0))
              .union(after_origin.agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit(1)))
              .union(last.withColumn("stage", F.lit(2))))
    return _conserved(counts.agg(*[F.max(F.when(F.col("stage") == i, F.col("n"))).alias(f"n{i}") for i in range(3)]))


def _conserved(counts: DataFrame) -> DataFrame:
    """The row conservation check of one row of counts: before the joins, between them and after."""
    out = q.unpivot_row(counts, [
        ("origin_weather", {"rows_before": F.col("n0"), "rows_after": F.col("n1")}),
        ("dest_weather", {"rows_before": F.col("n1"), "rows_after": F.col("n2")}),
    ], ["rows_before", "rows_after"])
    status = (F.when(F.col("rows_after") == F.col("rows_before"), "PASS")
              .when(F.col("rows_after") > F.col("rows_before"), "WARNING").otherwise("ERROR"))
    return out.withColumn("status", status)


def weather_null_rate_check(wide: DataFrame) -> DataFrame:
    """Weather columns of the enriched flights missing in more than 5% of rows."""
    counts = q.null_counts(wide, weather_columns())
    pct = F.when(F.col("rows") > 0, F.col("null_count") * 100.0 / F.col("rows"))
    return counts.select(
        "column", "null_count", pct.alias("null_pct"),
        F.when(F.coalesce(pct, F.lit(0.0)) <= NULL_RATE_LIMIT_PCT, "PASS").otherwise("WARNING").alias("status"))


def weather_range_check(wide: DataFrame, bounds: dict = STRICT_BOUNDS) -> DataFrame:
    """Weather values outside physical bounds, per origin and destination column."""
    per_col = {side + m: b for m, b in bounds.items() for side in ("origin_", "dest_")}
    out = q.range_violations(wide, per_col)
    return out.withColumn("status", F.when(F.col("out_of_range") == 0, "PASS").otherwise("WARNING"))


def wide_schema_check(spark: SparkSession, wide: DataFrame) -> DataFrame:
    return q.schema_diff(spark, wide, enriched_schema())


def weather_coverage_check(wide: DataFrame) -> DataFrame:
    """Flights without a matching origin or destination observation: FAIL when any."""
    counts = q.null_counts(wide, ["origin_time", "dest_time"])
    return counts.select(
        F.regexp_replace("column", "_time$", "").alias("column"),
        F.col("null_count").alias("missing"),
        F.when(F.col("null_count") > 0, "FAIL").otherwise("PASS").alias("status"))


def mixed_type_check(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    cols = cols or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return q.mixed_types(df, cols)


def weather_key_duplicates(weather: DataFrame, keys=("location_id", "time")) -> DataFrame:
    return q.key_duplicates(weather, list(keys), "copies")


def report_bounds() -> dict[str, tuple[float, float]]:
    return {side + m: b for m, b in REPORT_BOUNDS.items() for side in ("origin_", "dest_")}


def _texts(wide: DataFrame) -> list[str]:
    return [f.name for f in wide.schema.fields if f.dataType.simpleString() == "string"]


def enriched_measures(wide: DataFrame) -> list[Column]:
    """All counts over the enriched flights that the validation report needs, as aggregates of one pass.

    They can also be observed while the table is written, which saves the pass.
    """
    exprs = [F.count(F.lit(1)).alias("n2")]
    exprs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"null{i}") for i, c in enumerate(weather_columns())]
    exprs += [F.count(F.when((F.col(c) < lo) | (F.col(c) > hi), 1)).alias(f"oor{i}")
              for i, (c, (lo, hi)) in enumerate(report_bounds().items())]
    exprs += [F.count(F.when(numeric_like(c), 1)).alias(f"num{i}") for i, c in enumerate(_texts(wide))]
    return exprs + [F.count(F.when(~numeric_like(c), 1)).alias(f"oth{i}") for i, c in enumerate(_texts(wide))]


def validation_report(spark: SparkSession, standardized: DataFrame, after_origin: DataFrame,
                      wide: DataFrame, weather: DataFrame) -> DataFrame:
    """All checks as ``check, column, status, observed``; it never blocks a load.

    Every check over the enriched table (null rates, ranges, coverage,
    mixed text and its row count) is one fused aggregation, so the table is
    read once however many checks there are; the row counts before and
    after the origin join and the repeated-key count are three more small
    aggregations.  The schema check reads metadata only.
    """
    one = wide.agg(*enriched_measures(wide))
    conservation = join_row_conservation(standardized, after_origin, one.select("n2"), counted=True)
    return _report(spark, one, conservation, wide, weather)


def observed_report(spark: SparkSession, counts: dict[str, int], wide: DataFrame, weather: DataFrame) -> DataFrame:
    """The validation report from counts that were observed while the enriched flights were written.

    ``counts`` holds :func:`enriched_measures` and the rows before the weather
    joins and between them (``n0``, ``n1``), so the flights are not read again.
    """
    one = spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} long" for name in counts))
    return _report(spark, one, _conserved(one), wide, weather)


def _report(spark: SparkSession, one: DataFrame, conservation: DataFrame, wide: DataFrame, weather: DataFrame) -> DataFrame:
    wcols, bounds, texts = weather_columns(), report_bounds(), _texts(wide)

    def row(check, column, status, observed):
        return F.struct(F.lit(check).alias("check"), F.lit(column).cast("string").alias("column"),
                        status.alias("status"), observed.cast("string").alias("observed"))

    items = []
    for i, c in enumerate(wcols):
        pct = F.try_divide(F.col(f"null{i}") * 100.0, F.col("n2"))  # NULL for no flights at all
        ok = F.coalesce(pct, F.lit(0.0)) <= NULL_RATE_LIMIT_PCT
        items.append(row("weather_null_rate_check", c, F.when(ok, "PASS").otherwise("WARNING"), F.col(f"null{i}")))
    for i, c in enumerate(bounds):
        items.append(row("weather_range_check", c,
                         F.when(F.col(f"oor{i}") == 0, "PASS").otherwise("WARNING"), F.col(f"oor{i}")))
    for side in ("origin", "dest"):
        n = F.col(f"null{wcols.index(side + '_time')}")
        items.append(row("weather_coverage_check", side, F.when(n > 0, "FAIL").otherwise("PASS"), n))
    for i, c in enumerate(texts):
        mixed = (F.col(f"num{i}") > 0) & (F.col(f"oth{i}") > 0)
        items.append(row("mixed_type_check", c, F.when(mixed, "WARNING").otherwise("PASS"), F.col(f"num{i}")))
    fused = one.select(F.inline(F.array(*items)))

    parts = [
        fused,
        conservation.select(F.lit("join_row_conservation").alias("check"), "column", "status",
                            F.col("rows_after").cast("string").alias("observed")),
        wide_schema_check(spark, wide).select(
            F.lit("wide_schema_check").alias("check"), "column", "status",
            F.coalesce(F.col("actual_type"), F.lit("absent")).alias("observed")),
    ]
    dup = weather_key_duplicates(weather, ("location_id", "time")).agg(F.count(F.lit(1)).alias("keys"))
    parts.append(dup.select(
        F.lit("weather_key_duplicates").alias("check"), F.lit(None).cast("string").alias("column"),
        F.when(F.col("keys") > 0, "WARNING").otherwise("PASS").alias("status"),
        F.col("keys").cast("string").alias("observed")))
    return reduce(DataFrame.unionByName, parts)


def star_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, unique and foreign-key violations of the airport star, one row per constraint."""
    t = tables
    checks = [
        ("dim_date", "pk_date_key", q.primary_key_violations(t["dim_date"], "date_key")),
        ("dim_time", "pk_time_key", q.primary_key_violations(t["dim_time"], "time_key")),
        ("dim_airline", "pk_airline_key", q.primary_key_violations(t["dim_airline"], "airline_key")),
        ("dim_airline", "unique_airline_code", q.unique_violations(t["dim_airline"], "airline_code")),
        ("dim_airport", "pk_airport_key", q.primary_key_violations(t["dim_airport"], "airport_key")),
        ("dim_airport", "unique_airport_code", q.unique_violations(t["dim_airport"], "airport_code")),
        ("dim_weather", "pk_weather_key", q.primary_key_violations(t["dim_weather"], "weather_key")),
        ("dim_weather", "fk_date_key",
         q.foreign_key_violations(t["dim_weather"], "date_key", t["dim_date"], "date_key")),
        ("dim_weather", "fk_time_key",
         q.foreign_key_violations(t["dim_weather"], "time_key", t["dim_time"], "time_key")),
        ("fact_flight", "pk_flight_key", q.primary_key_violations(t["fact_flight"], "flight_key")),
    ]
    fact_fks = {
        "date_key": (t["dim_date"], "date_key"), "airline_key": (t["dim_airline"], "airline_key"),
        "origin_airport_key": (t["dim_airport"], "airport_key"), "dest_airport_key": (t["dim_airport"], "airport_key"),
        "dep_time_key": (t["dim_time"], "time_key"), "arr_time_key": (t["dim_time"], "time_key"),
        "origin_weather_key": (t["dim_weather"], "weather_key"), "dest_weather_key": (t["dim_weather"], "weather_key"),
    }
    parts = [v.select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), "violations")
             for table, name, v in checks]
    parts.append(q.foreign_keys_violations(t["fact_flight"], fact_fks).select(
        F.lit("fact_flight").alias("table_name"), F.concat(F.lit("fk_"), "column").alias("constraint_name"), "violations"))
    return reduce(DataFrame.unionByName, parts).withColumn(
        "status", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL"))
