"""The scripted load: raw flights and the weather export to the city star.

Flow (each step a lazy DataFrame function)::

    flights_raw -> top_city_filter -> clean -> standardize_etl --+
                                                                 +-> enrich -> city star
    weather_feed_lines -> parse_weather_feed --------------------+

Cities are ranked before cleaning and encoders are fitted after it, so the
order of the steps is part of the result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.functions.scalar import date_key, hhmm_floor_hour
from aerowx.operators.cleaning import (
    cast_to_long,
    drop_incomplete_rows,
    fill_nulls,
    fill_nulls_where,
    top_k_filter,
    top_k_values,
)
from aerowx.operators.encoding import encode_combinations, label_dictionary, label_encode, ordinal_code, require_listed
from aerowx.operators.joins import DEFAULT_BROADCAST_ROWS, beside_by_day, broadcast_if_small, time_bucket_join
from aerowx.plans.schema import (
    ACTUALS,
    CITY_LIST,
    DELAY_CAUSES,
    DROPPED_IN_CLEANING,
    ETL_DIFFERENCES,
    ETL_LABEL_CODES,
)
from aerowx.sources.feed import FEED_MEASURES

CITY_COLUMNS = ["origin_city", "dest_city"]
#: The texts of a flight that get codes.
NAME_COLUMNS = [*ETL_LABEL_CODES, *CITY_COLUMNS]
WEATHER_KEYS = ["date", "location_id", "time_hour_minute"]


def top_city_filter(flights: DataFrame, k: int = 10, busiest: dict[str, DataFrame] | None = None) -> DataFrame:
    """Flights whose origin city and destination city are each in their own top ``k``.

    Both lists come from the unfiltered input; NULL cities never match and
    repeated rows stay repeated.  ``busiest`` may give the lists (:func:`busiest_cities`).
    """
    return top_k_filter(flights, CITY_COLUMNS, k, busiest).select(*flights.columns)


def busiest_cities(flights: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The lists of :func:`top_city_filter`, found once for all steps that filter by them."""
    lists = {c: top_k_values(flights, c, k) for c in CITY_COLUMNS}
    return {c: flights.sparkSession.createDataFrame(top.collect(), top.schema) for c, top in lists.items()}


def clean(top: DataFrame) -> DataFrame:
    """Drops two columns, zero-fills cause delays, removes flown flights lacking an actual.

    A row goes when ``cancelled = 0`` and any actual is NULL (diverted flights
    without arrival data included).  ``cancelled`` NULL or 1 keeps the row.
    """
    out = top.drop(*DROPPED_IN_CLEANING)
    out = fill_nulls(out, DELAY_CAUSES, 0)
    return drop_incomplete_rows(out, "cancelled", 0, ACTUALS)


def flight_labels(cleaned: DataFrame, cities: list[str] = CITY_LIST) -> DataFrame:
    """One small dictionary of distinct values that serves the label codes and the city check.

    A city outside ``cities`` raises :class:`UnknownCategoryError` here,
    before any result can be written.
    """
    dictionary = broadcast_if_small(label_dictionary(
        cleaned, NAME_COLUMNS, include_null=True))
    require_listed(dictionary, CITY_COLUMNS, cities)
    return dictionary


def flight_names(cleaned: DataFrame) -> DataFrame:
    """The few combinations of carrier, airport and city names; kept, so that no later step reads all flights for them."""
    return cleaned.select(*NAME_COLUMNS).distinct().persist(StorageLevel.MEMORY_AND_DISK)


def standardize_etl(cleaned: DataFrame, cities: list[str] = CITY_LIST, dictionary: DataFrame | None = None,
                    names: DataFrame | None = None) -> DataFrame:
    """Date keys, label codes, city-list codes, zero-filled cancelled actuals, integer measures.

    ``names`` and ``dictionary`` may be given as :func:`flight_names` and
    :func:`flight_labels` made them, for example from more flights than are standardized.
    """
    if names is None:
        names = flight_names(cleaned)
    if dictionary is None:
        dictionary = flight_labels(names, cities)
    out = cleaned.withColumn("fl_date", date_key("fl_date"))
    out = fill_nulls_where(out, ACTUALS, F.col("cancelled") == 1, 0)
    doubles = [f.name for f in out.schema.fields if f.dataType.simpleString() == "double"]
    out = cast_to_long(out, doubles, rounding="truncate")
    return encode_combinations(out, NAME_COLUMNS, lambda found: with_codes(found, dictionary, cities), names)


def with_codes(flights: DataFrame, dictionary: DataFrame, cities: list[str] = CITY_LIST) -> DataFrame:
    """Adds the label codes and the city-list codes."""
    return label_encode(flights, ETL_LABEL_CODES, dictionary=dictionary).withColumns({
        "origin_cities_encode": ordinal_code("origin_city", cities),
        "dest_cities_encode": ordinal_code("dest_city", cities),
    })


def with_hour_buckets(flights: DataFrame) -> DataFrame:
    """Adds ``crs_dep_time_rounded`` / ``crs_arr_time_rounded`` next to their sources."""
    cols = []
    for c in flights.columns:
        cols.append(F.col(c))
        if c in ("crs_dep_time", "crs_arr_time"):
            cols.append(hhmm_floor_hour(c).alias(f"{c}_rounded"))
    return flights.select(*cols)


def add_differences(df: DataFrame, differences) -> DataFrame:
    """Destination-minus-origin weather differences; NULL propagates."""
    return df.withColumns({name: F.col(a) - F.col(b) for name, a, b in differences})


def beside_weather(standardized: DataFrame, weather: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                   by_day: bool = False) -> tuple[DataFrame, DataFrame]:
    """The flights and the weather columns the joins use, placed so that both weather joins need one shuffle at most.

    With ``by_day`` the flights of a day are brought together in any case.
    """
    return beside_by_day(standardized, "fl_date", weather.select(*WEATHER_KEYS, "time", *FEED_MEASURES), "date",
                         max_broadcast_rows, always=by_day)


def join_origin_weather(standardized: DataFrame, weather: DataFrame,
                        max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hour buckets, then origin weather by (fl_date, origin city code, departure hour).

    ``max_broadcast_rows=None`` means ``weather`` was already checked.
    """
    w = weather.select(*WEATHER_KEYS, "time", *FEED_MEASURES)
    return time_bucket_join(with_hour_buckets(standardized), w,
                            ["fl_date", "origin_cities_encode", "crs_dep_time_rounded"],
                            WEATHER_KEYS, "origin_", max_rows=max_broadcast_rows)


def join_dest_weather(flights: DataFrame, weather: DataFrame, overnight_arrival: bool = False,
                      max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Destination weather by (date, destination city code, arrival hour).

    The date is the departure date (``fl_date``) unless ``overnight_arrival``
    is set, in which case a flight whose scheduled arrival clock is earlier
    than its departure clock uses the next day.
    """
    w = weather.select(*WEATHER_KEYS, "time", *FEED_MEASURES)
    if not overnight_arrival:
        return time_bucket_join(flights, w, ["fl_date", "dest_cities_encode", "crs_arr_time_rounded"],
                                WEATHER_KEYS, "dest_", max_rows=max_broadcast_rows)
    next_day = date_key(F.date_add(F.to_date(F.col("fl_date").cast("string"), "yyyyMMdd"), 1))
    arrival_date = F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), next_day) \
        .otherwise(F.col("fl_date"))
    out = time_bucket_join(flights.withColumn("__arr_date", arrival_date), w,
                           ["__arr_date", "dest_cities_encode", "crs_arr_time_rounded"],
                           WEATHER_KEYS, "dest_", max_rows=max_broadcast_rows)
    return out.drop("__arr_date")


def enrich(standardized: DataFrame, weather: DataFrame, overnight_arrival: bool = False,
           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Origin and destination weather by date, city code and hour bucket, plus five differences.

    A weather key present k times gives k rows; no match gives NULLs.
    """
    standardized, w = beside_weather(standardized, weather, max_broadcast_rows)
    out = join_origin_weather(standardized, w, None)
    out = join_dest_weather(out, w, overnight_arrival, None)
    return add_differences(out, ETL_DIFFERENCES)
