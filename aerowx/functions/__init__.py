"""Column expressions shared by the operators and the domain plans."""

from aerowx.functions.scalar import (
    date_key,
    hhmm,
    hhmm_floor_hour,
    label_ranges,
    numeric_like,
    round_half_away,
    round_ratio,
)
from aerowx.functions.names import normalize_name, normalize_columns

__all__ = [
    "date_key",
    "hhmm",
    "hhmm_floor_hour",
    "label_ranges",
    "numeric_like",
    "round_half_away",
    "round_ratio",
    "normalize_name",
    "normalize_columns",
]
