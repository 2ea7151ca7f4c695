"""The semicolon-separated hourly weather export.

The export arrives as text lines (``line_no``, ``line``): line 1 is a header
whose names carry units, every other line is one site-hour.  Fields are split
on ``;`` without quoting.  A line with more fields than the header is skipped,
a shorter one is padded with NULL, and an empty field is NULL.  Everything is
parsed with Spark expressions on the lines themselves, so the work is spread
over the partitions of the line table; only the single header line is read on
the driver, to map positions to names.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.functions.names import normalize_name

# Warehouse name and type of each field of the export, in file order.
FEED_FIELDS = [
    ("location_id", "bigint"),
    ("time", "string"),
    ("temperature_2m_c", "double"),
    ("precipitation_mm", "double"),
    ("rain_mm", "double"),
    ("snowfall_cm", "double"),
    ("weather_code_wmo_code", "bigint"),
    ("surface_pressure_hpa", "double"),
    ("cloud_cover_percent", "bigint"),
    ("cloud_cover_low_percent", "bigint"),
    ("wind_speed_10m_kmh", "double"),
    ("wind_speed_100m_kmh", "double"),
    ("wind_direction_10m_deg", "bigint"),
    ("wind_direction_100m_deg", "bigint"),
    ("wind_gusts_10m_kmh", "double"),
]

FEED_MEASURES = [name for name, _ in FEED_FIELDS[2:]]


def header_names(lines: DataFrame, separator: str = ";") -> list[str]:
    """Normalised names of the header line (line 1)."""
    row = lines.where(F.col("line_no") == 1).select("line").first()
    if row is None:
        raise ValueError("the weather export has no header line")
    return [normalize_name(h) for h in row["line"].split(separator)]


def _typed(text, dtype: str):
    """Parses a text field; numbers keep their value, so '12.0' as bigint is 12."""
    if dtype == "string":
        return text
    number = text.try_cast("double")
    if dtype == "bigint":
        return F.when(number == F.floor(number), number.cast("long"))
    return number


def _check_header(names: list[str]) -> None:
    expected = [n for n, _ in FEED_FIELDS]
    if names != expected:
        raise ValueError(f"unexpected weather export header: {names}")


def parse_weather_feed(lines: DataFrame, separator: str = ";") -> DataFrame:
    """Typed hourly rows with warehouse names, plus ``date`` and ``time_hour_minute``.

    The header must name the fields of :data:`FEED_FIELDS` in that order once
    normalised; anything else fails the parse before any row is read.
    """
    _check_header(header_names(lines, separator))
    return parse_feed_rows(lines.where(F.col("line_no") > 1), separator)


def read_weather_export(spark: SparkSession, path: str, separators=(";", ",")) -> DataFrame:
    """Reads weather export text files directly, tolerating bad lines.

    The separator is the first of ``separators`` that splits the header into
    the expected names (the export is semicolon-separated; a comma file is
    accepted too).  The header is recognised by its first field, so it is
    dropped from every file of a multi-file export, and data lines are
    parsed exactly as :func:`parse_weather_feed` parses them.
    """
    text = spark.read.text(path)
    first_field = F.lower(F.trim(F.split(F.col("value"), "[;,]", 2).getItem(0)))
    header = text.where(first_field == "location_id").select("value").first()
    if header is None:
        raise ValueError(f"no weather export header found under {path}")
    for sep in separators:
        names = [normalize_name(h) for h in header["value"].split(sep)]
        if names == [n for n, _ in FEED_FIELDS]:
            data = text.where(F.col("value") != header["value"]).select(F.col("value").alias("line"))
            return parse_feed_rows(data, sep)
    raise ValueError(f"unexpected weather export header: {header['value']!r}")


def read_weather_exports(spark: SparkSession, path: str) -> DataFrame:
    """Reads a folder of exports, each separated by semicolons or by commas as its own header is.

    Every file starts with the header.  Lines are parsed as by
    :func:`parse_weather_feed`; ``separator`` tells that of the row's file.  A
    file with another header fails the read.
    """
    text = spark.read.option("recursiveFileLookup", True).text(path).select("value", F.col("_metadata.file_path").alias("file"))
    is_header = F.lower(F.trim(F.split("value", "[;,]", 2)[0])) == "location_id"
    separator = F.when(F.contains("value", F.lit(";")), ";").otherwise(",")
    headers = text.where(is_header).select("file", "value", separator.alias("separator")).distinct()
    for header in headers.select("value", "separator").distinct().collect():  # as many as there are kinds of header
        _check_header([normalize_name(name) for name in header["value"].split(header["separator"])])
    lines = text.where(~is_header).join(headers.select("file", "separator"), "file").select(F.col("value").alias("line"), "separator")
    return reduce(DataFrame.union, [
        parse_feed_rows(lines.where(F.col("separator") == s), s).withColumn("separator", F.lit(s)) for s in (";", ",")])


def parse_feed_rows(data_lines: DataFrame, separator: str = ";") -> DataFrame:
    """Parses data lines (column ``line``): split without quoting, skip long, pad short."""
    width = len(FEED_FIELDS)
    fields = F.split(F.col("line"), F.lit(re.escape(separator)), -1)
    parts = (data_lines.select(fields.alias("f"))
             .where(F.size("f") <= width))
    cols = []
    for i, (name, dtype) in enumerate(FEED_FIELDS):
        raw = F.get(F.col("f"), i)
        text = F.when(raw != "", raw)
        cols.append(_typed(text, dtype).alias(name))
    parsed = parts.select(*cols)
    # The time text is read positionally; a malformed stamp gives NULL keys.
    t = F.col("time")
    wellformed = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z")
    day = F.concat(F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2))
    clock = F.concat(F.substring(t, 12, 2), F.substring(t, 15, 2))
    return parsed.select(
        "location_id", "time",
        F.when(wellformed, day.try_cast("long")).alias("date"),
        F.when(wellformed, clock.try_cast("long")).alias("time_hour_minute"),
        *FEED_MEASURES,
    )
