"""Lenient parsers for the report's text leaves, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ymd_date(c) -> Column:
    """``yyyyMMdd`` text to a date: exactly eight digits forming a real date, else null.

    ``''``, ``'20240230'`` and ``'2024-03-01'`` give null; the row is kept.
    """
    s = _col(c)
    return F.when(s.rlike("^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def whole_number(c) -> Column:
    """Numeric text rounded half up to a whole number (``'1.5'`` gives 2); null if not a number."""
    return _col(c).try_cast("decimal(38,0)").try_cast("bigint")


def join_list(c, sep: str = "; ") -> Column:
    """Array elements joined with ``sep``: a null list stays null, an empty one gives ``''``.

    Null elements join as empty text.
    """
    return F.array_join(_col(c), sep, "")


def blank_label(c, label: str = "(blank)") -> Column:
    """Null and ``''`` grouped under one label; other values as written."""
    s = _col(c)
    return F.when(s.isNull() | (s == ""), F.lit(label)).otherwise(s)


def pct(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """100 * numerator / denominator rounded half up; null when the denominator is 0 or null."""
    return F.round(F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double")), digits)
