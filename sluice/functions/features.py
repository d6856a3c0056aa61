"""Row-level features: threshold flags, weekend flag and day distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def above(c: Column | str, threshold: float) -> Column:
    """1 when the value is strictly above ``threshold``, else 0 (null gives 0)."""
    return F.when(_col(c) > F.lit(threshold), 1).otherwise(0).cast("int")


def below(c: Column | str, threshold: float) -> Column:
    """1 when the value is strictly below ``threshold``, else 0 (null gives 0)."""
    return F.when(_col(c) < F.lit(threshold), 1).otherwise(0).cast("int")


def is_weekend(c: Column | str) -> Column:
    """1 on Saturday or Sunday, else 0; a null date gives 0."""
    return F.when(F.dayofweek(_col(c)).isin(1, 7), 1).otherwise(0).cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end`` (negative when end is earlier); null if either is."""
    return F.datediff(_col(end), _col(start))
