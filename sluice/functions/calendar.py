"""Calendar parts of a date: ISO-8601 week and week-year, month and year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number, 1 to 53 (2024-12-30 is week 1)."""
    return F.weekofyear(_col(c)).cast("int")


def iso_year(c: Column | str) -> Column:
    """The year an ISO week belongs to (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(c)).cast("int")


def calendar_parts(c: Column | str) -> dict[str, Column]:
    """ISO week, ISO week-year, month and calendar year, all null for a null date."""
    x = _col(c)
    return {
        "iso_week": iso_week(x),
        "iso_year": iso_year(x),
        "month": F.month(x).cast("int"),
        "cal_year": F.year(x).cast("int"),
    }
