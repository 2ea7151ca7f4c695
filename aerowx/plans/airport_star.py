"""The airport star: five dimensions with consecutive keys and a fact of surrogate keys.

Airports, clock hours and weather each play two roles in the fact (origin
and destination, departure and arrival).  Dimensions are aggregations over
the gold table or the staged weather; consecutive keys come from
:func:`aerowx.operators.keys.consecutive_key`, which never gathers rows into
one task.  Lookups are left joins on keys unique in the dimension, so they
neither add nor drop fact rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions.scalar import int_div
from aerowx.operators.joins import DEFAULT_BROADCAST_ROWS, beside_by_day, broadcast_if_small
from aerowx.operators.keys import consecutive_key
from aerowx.plans.schema import DELAY_CAUSES, WEATHER_MEASURES

#: Adds a key of the given name to rows that are unique in the given columns.
Numbering = Callable[[DataFrame, str, list[str]], DataFrame]

#: The numbered dimensions: name of the key, and the columns it stands for.
NATURAL_KEYS = {
    "dim_airline": ("airline_key", ["airline_code"]),
    "dim_airport": ("airport_key", ["airport_code"]),
    "dim_weather": ("weather_key", ["location_id", "date_key", "time_key"]),
}

FACT_MEASURES = [
    "fl_number", "dot_code", "crs_dep_time", "crs_arr_time", "dep_time", "dep_delay",
    "taxi_out", "wheels_off", "wheels_on", "taxi_in", "arr_time", "arr_delay", "cancelled",
    "diverted", "crs_elapsed_time", "elapsed_time", "air_time", "distance", *DELAY_CAUSES,
    "temp_2m_diff", "surface_pressure_diff", "wind_speed_10m_diff", "wind_speed_100m_diff",
    "dest_cloud_cover_diff",
]


def dim_date(gold: DataFrame) -> DataFrame:
    """Flight dates present; weekday 0 is Sunday."""
    keys = gold.where(F.col("fl_date").isNotNull()).select("fl_date").distinct()
    d = F.to_date(F.col("fl_date").cast("string"), "yyyyMMdd")
    return keys.select(
        F.col("fl_date").alias("date_key"), d.alias("date_value"),
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        (F.dayofweek(d) - 1).alias("day_of_week"))


def dim_time(gold: DataFrame) -> DataFrame:
    """Scheduled departure and arrival hour buckets together; 2400 is hour 24."""
    buckets = (gold.select(F.col("crs_dep_time_rounded").alias("t"))
               .union(gold.select(F.col("crs_arr_time_rounded").alias("t")))
               .where(F.col("t").isNotNull()).distinct())
    return buckets.select(F.col("t").cast("int").alias("time_key"),
                          int_div("t", 100).cast("int").alias("hour"),
                          F.pmod(F.col("t"), F.lit(100)).cast("int").alias("minute"))


def dim_airline(gold: DataFrame, number: Numbering = consecutive_key) -> DataFrame:
    """One row per carrier code: smallest name seen with it, its codes, key by code order.

    The smallest name is taken over non-null names (a NULL name is used only
    when the code never carries a name), as SQL ``MIN`` would.
    """
    per_code = (gold.where(F.col("airline_code").isNotNull())
                .groupBy("airline_code")
                .agg(F.min(F.struct(F.col("airline").isNull().alias("missing"), "airline",
                                    "airlines_encode", "airline_code_encode")).alias("m"))
                .select("airline_code", "m.airline", "m.airlines_encode", "m.airline_code_encode"))
    keyed = number(per_code, *NATURAL_KEYS["dim_airline"])
    return keyed.select("airline_key", "airline_code", "airline", "airlines_encode",
                        "airline_code_encode")


def airline_codes_with_several_names(gold: DataFrame) -> DataFrame:
    """Carrier codes seen with more than one airline name, and those names."""
    return (gold.where(F.col("airline_code").isNotNull() & F.col("airline").isNotNull())
            .groupBy("airline_code")
            .agg(F.sort_array(F.collect_set("airline")).alias("names"))
            .where(F.size("names") > 1))


def dim_airport(gold: DataFrame, number: Numbering = consecutive_key) -> DataFrame:
    """Origin and destination airports merged, with the smallest city name and its site code."""
    roles = (gold.select(F.col("origin").alias("airport_code"), F.col("origin_city").alias("city_name"),
                         F.col("origin_cities_encode").alias("city_location_id"))
             .union(gold.select(F.col("dest").alias("airport_code"), F.col("dest_city").alias("city_name"),
                                F.col("dest_cities_encode").alias("city_location_id")))
             .where(F.col("airport_code").isNotNull()).distinct())
    per_code = (roles.groupBy("airport_code")
                .agg(F.min(F.struct(F.col("city_name").isNull().alias("missing"), "city_name",
                                    "city_location_id")).alias("m"))
                .select("airport_code", "m.city_name", "m.city_location_id"))
    keyed = number(per_code, *NATURAL_KEYS["dim_airport"])
    return keyed.select("airport_key", "airport_code", "city_name", "city_location_id")


def dim_weather(weather_std: DataFrame, number: Numbering = consecutive_key) -> DataFrame:
    """One observation per (site, date, clock hour): earliest time, measures as doubles.

    A repeated key keeps the row with the earliest time (ties by measure
    values), chosen by a mergeable ``min`` so a hot key combines map-side.
    """
    measures = [F.col(m).cast("double").alias(m) for m in WEATHER_MEASURES]
    picked = (weather_std.select("location_id", "date", "time_hour_minute", "time", *measures)
              .groupBy("location_id", "date", "time_hour_minute")
              .agg(F.min(F.struct("time", *WEATHER_MEASURES)).alias("m")))
    flat = picked.select(
        "location_id", F.col("date").alias("date_key"),
        F.col("time_hour_minute").cast("int").alias("time_key"),
        F.col("m.time").alias("obs_time"), *[F.col(f"m.{m}").alias(m) for m in WEATHER_MEASURES])
    keyed = number(flat, *NATURAL_KEYS["dim_weather"])
    return keyed.select("weather_key", "location_id", "date_key", "time_key", "obs_time",
                        *WEATHER_MEASURES)


def fact_flight(gold: DataFrame, dims: dict[str, DataFrame],
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each gold flight with a consecutive key and eight dimension keys (NULL when unmatched)."""
    def small(df):
        return broadcast_if_small(df, max_broadcast_rows)

    out = gold
    dd = small(dims["dim_date"].select(F.col("date_key").alias("__d")))
    out = out.join(dd, F.col("fl_date") == F.col("__d"), "left").withColumnRenamed("__d", "date_key")
    al = small(dims["dim_airline"].select(F.col("airline_code").alias("__ac"), "airline_key"))
    out = out.join(al, F.col("airline_code") == F.col("__ac"), "left").drop("__ac")
    ap = dims["dim_airport"].select("airport_code", "airport_key")
    ap = small(ap)
    for side in ("origin", "dest"):
        a = ap.select(F.col("airport_code").alias(f"__{side}_ap"),
                      F.col("airport_key").alias(f"{side}_airport_key"))
        out = out.join(a, F.col(side) == F.col(f"__{side}_ap"), "left").drop(f"__{side}_ap")
    tk = small(dims["dim_time"].select("time_key"))
    for src, dst in (("crs_dep_time_rounded", "dep_time_key"), ("crs_arr_time_rounded", "arr_time_key")):
        t = tk.select(F.col("time_key").alias(dst))
        out = out.join(t, F.col(src) == F.col(dst), "left")
    out, wk = beside_by_day(out, "fl_date", dims["dim_weather"].select("location_id", "date_key", "time_key", "weather_key"),
                            "date_key", max_broadcast_rows)
    for side, clock in (("origin", "crs_dep_time_rounded"), ("dest", "crs_arr_time_rounded")):
        w = wk.select(F.col("location_id").alias(f"__{side}_l"), F.col("date_key").alias(f"__{side}_d"),
                      F.col("time_key").alias(f"__{side}_t"),
                      F.col("weather_key").alias(f"{side}_weather_key"))
        cond = ((F.col(f"{side}_cities_encode") == F.col(f"__{side}_l"))
                & (F.col("fl_date") == F.col(f"__{side}_d")) & (F.col(clock) == F.col(f"__{side}_t")))
        out = out.join(w, cond, "left").drop(f"__{side}_l", f"__{side}_d", f"__{side}_t")
    keys = ["date_key", "airline_key", "origin_airport_key", "dest_airport_key", "dep_time_key",
            "arr_time_key", "origin_weather_key", "dest_weather_key"]
    keyed = consecutive_key(out.select(*keys, *FACT_MEASURES), "flight_key")
    return keyed.select("flight_key", *keys, *FACT_MEASURES)


def airport_star(gold: DataFrame, weather_std: DataFrame, number: Numbering = consecutive_key) -> dict[str, DataFrame]:
    """The six tables of the airport star, dimensions first; ``number`` gives the dimensions their keys."""
    dims = {
        "dim_date": dim_date(gold),
        "dim_time": dim_time(gold),
        "dim_airline": dim_airline(gold, number),
        "dim_airport": dim_airport(gold, number),
        "dim_weather": dim_weather(weather_std, number),
    }
    dims["fact_flight"] = fact_flight(gold, dims)
    return dims


# DuckDB SQL for every fact column except the consecutive flight_key (whose
# assignment to rows is free): the dimension keys follow from the ordered
# natural keys, so they can be stated exactly.  Used by the tests.
FACT_FLIGHT_WITHOUT_FLIGHT_KEY_SQL = """-- include: _clean_chain, _elt_standardize, _gold
airline_keys AS (
    SELECT airline_code, row_number() OVER (ORDER BY airline_code) AS airline_key
    FROM (SELECT DISTINCT airline_code FROM gold WHERE airline_code IS NOT NULL)
),
airport_keys AS (
    SELECT a AS airport_code, row_number() OVER (ORDER BY a) AS airport_key
    FROM (SELECT origin AS a FROM gold UNION SELECT dest FROM gold) WHERE a IS NOT NULL
),
hour_keys AS (
    SELECT t FROM (SELECT crs_dep_time_rounded AS t FROM gold UNION SELECT crs_arr_time_rounded FROM gold)
    WHERE t IS NOT NULL
),
weather_keys AS (
    SELECT location_id, date, time_hour_minute,
        row_number() OVER (ORDER BY location_id, date, time_hour_minute) AS weather_key
    FROM (SELECT DISTINCT location_id, date, time_hour_minute FROM weather_std)
)
SELECT g.fl_date AS date_key, CAST(al.airline_key AS BIGINT) AS airline_key,
    CAST(oa.airport_key AS BIGINT) AS origin_airport_key, CAST(da.airport_key AS BIGINT) AS dest_airport_key,
    CAST(dh.t AS INTEGER) AS dep_time_key, CAST(ah.t AS INTEGER) AS arr_time_key,
    CAST(ow.weather_key AS BIGINT) AS origin_weather_key, CAST(dw.weather_key AS BIGINT) AS dest_weather_key,
    g.fl_number, g.dot_code, g.crs_dep_time, g.crs_arr_time, g.dep_time, g.dep_delay, g.taxi_out,
    g.wheels_off, g.wheels_on, g.taxi_in, g.arr_time, g.arr_delay, g.cancelled, g.diverted,
    g.crs_elapsed_time, g.elapsed_time, g.air_time, g.distance, g.delay_due_carrier, g.delay_due_weather,
    g.delay_due_nas, g.delay_due_security, g.delay_due_late_aircraft, g.temp_2m_diff,
    g.surface_pressure_diff, g.wind_speed_10m_diff, g.wind_speed_100m_diff, g.dest_cloud_cover_diff
FROM gold g
LEFT JOIN airline_keys al ON al.airline_code = g.airline_code
LEFT JOIN airport_keys oa ON oa.airport_code = g.origin
LEFT JOIN airport_keys da ON da.airport_code = g.dest
LEFT JOIN hour_keys dh ON dh.t = g.crs_dep_time_rounded
LEFT JOIN hour_keys ah ON ah.t = g.crs_arr_time_rounded
LEFT JOIN weather_keys ow ON ow.location_id = g.origin_cities_encode AND ow.date = g.fl_date
    AND ow.time_hour_minute = g.crs_dep_time_rounded
LEFT JOIN weather_keys dw ON dw.location_id = g.dest_cities_encode AND dw.date = g.fl_date
    AND dw.time_hour_minute = g.crs_arr_time_rounded
"""
