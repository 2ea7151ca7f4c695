"""Column-name normalisation to warehouse names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Unit spellings in source headers and the warehouse suffix each becomes,
# applied in this order before parentheses and separators are removed.
UNIT_SUFFIXES = [
    ("°c", "c"),
    ("°", "deg"),
    ("%", "percent"),
    ("km/h", "kmh"),
]


def normalize_name(name: str) -> str:
    """Warehouse form of a header name.

    ``'temperature_2m (°C)'`` -> ``'temperature_2m_c'``,
    ``'cloud_cover (%)'`` -> ``'cloud_cover_percent'``,
    ``'wind_speed_10m (km/h)'`` -> ``'wind_speed_10m_kmh'``,
    ``'wind_direction_10m (°)'`` -> ``'wind_direction_10m_deg'``,
    ``'weather_code (wmo code)'`` -> ``'weather_code_wmo_code'``.
    """
    s = name.strip().lower()
    for unit, suffix in UNIT_SUFFIXES:
        s = s.replace(unit, suffix)
    s = s.replace("(", " ").replace(")", " ")
    s = re.sub(r"[\s/\-]+", "_", s.strip())
    return re.sub(r"_+", "_", s).strip("_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Renames every column with :func:`normalize_name`; two names colliding is an error."""
    new = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.toDF(*new)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-cases every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def place_after(df: DataFrame, col: str, anchor: str) -> DataFrame:
    """Moves ``col`` to just after ``anchor``; other columns keep their order."""
    rest = [c for c in df.columns if c != col]
    i = rest.index(anchor) + 1
    return df.select(*rest[:i], col, *rest[i:])
