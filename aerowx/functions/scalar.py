"""Scalar column expressions.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    if isinstance(c, str):
        return F.col(c)
    if isinstance(c, (int, float)):
        return F.lit(c)
    return c


def int_div(a, b) -> Column:
    """SQL ``a div b``: integer division of longs, truncating toward zero."""
    return F.call_function("div", _col(a).cast("long"), _col(b).cast("long"))


def date_key(c) -> Column:
    """A date or timestamp as the integer ``yyyymmdd`` (2019-01-09 -> 20190109)."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def hhmm(c) -> Column:
    """Clock time of a timestamp as the integer ``HHMM`` (01:00 -> 100)."""
    t = _col(c)
    return (F.hour(t) * 100 + F.minute(t)).cast("long")


def hhmm_floor_hour(c) -> Column:
    """Floors an ``HHMM`` clock value to its hour: 1151 -> 1100, 5 -> 0.

    2400 stays 2400 and NULL stays NULL.  Integer division keeps it exact
    (``1151 / 100`` would be 11.51).
    """
    return int_div(c, 100) * 100


def round_half_away(c, scale: int = 2) -> Column:
    """Rounds half away from zero (Spark's ``round`` is HALF_UP on the value)."""
    return F.round(_col(c), scale)


def round_ratio(num, den, scale: int = 2) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``scale`` decimals.

    ``num`` and ``den`` are integer valued.  The rounding is decided in
    integer arithmetic on the exact ratio, so ``201 / 200`` gives 1.01 where a
    binary double would give 1.0:
    ``sign * ((2 * 10^scale * |num| + |den|) div (2 * |den|)) / 10^scale``.
    NULL when ``den`` is 0 or NULL.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    m = 10 ** scale
    negative = (n < 0) != (d < 0)
    q = F.call_function("div", F.abs(n) * (2 * m) + F.abs(d), F.abs(d) * 2)
    value = q.cast("double") / float(m)
    return (F.when(d.isNull() | (d == 0), F.lit(None).cast("double"))
            .when(negative, -value).otherwise(value))


def label_ranges(rules: Sequence[tuple[str, Column]], default=None) -> Column:
    """First matching rule wins, like a SQL ``CASE``; unmatched rows get ``default``.

    Each rule is ``(label, predicate)``.  A NULL input fails every comparison
    and gets the default (NULL unless given).
    """
    expr = None
    for label, pred in rules:
        expr = F.when(pred, F.lit(label)) if expr is None else expr.when(pred, F.lit(label))
    if default is None:
        return expr.otherwise(F.lit(None).cast("string"))
    return expr.otherwise(F.lit(default))


def numeric_like(c) -> Column:
    """True for text that is, as a whole, ``-?digits(.digits)?``.

    The pattern ends in ``\\z`` because ``$`` would also match before a final
    newline, letting ``'12\\n'`` pass.
    """
    return _col(c).rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
