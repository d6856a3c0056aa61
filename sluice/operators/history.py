"""Snapshot history: changes between deliveries, validity intervals and versions as of a day.

Landed snapshots are append-only, one ``run_date`` per delivery.  These
operators read them as a history: what changed from one delivery to the next
(a per-key ``lag`` over delivery days), which attribute versions were valid when
(gaps-and-islands over delivery days), and which version held on a given day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def changed_columns(cols: Sequence[str], prefix: str = "prev_") -> Column:
    """Names of ``cols`` whose value differs from ``prefix + col`` (null equals null)."""
    return F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"{prefix}{c}")), F.lit(c)) for c in cols])
    )


def snapshot_diff(
    per_day: DataFrame, key: str, day: str, cols: Sequence[str]
) -> DataFrame:
    """For one row per (key, day), the columns that changed since the key's
    previous delivered day.  Rows per key are delivery days, so the window is small."""
    w = Window.partitionBy(key).orderBy(day)
    staged = per_day.select(
        key, day, *cols,
        F.lag(day).over(w).alias(f"prev_{day}"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
    )
    return (
        staged.where(F.col(f"prev_{day}").isNotNull())
        .select(key, day, F.col(f"prev_{day}"), changed_columns(cols).alias("changed"))
        .where(F.size("changed") > 0)
    )


def validity_intervals(
    per_day: DataFrame, key: str, day: str, compared: Sequence[str], carried: Sequence[str]
) -> DataFrame:
    """Versions of each key as ``valid_from`` / ``valid_to`` intervals.

    A version is a maximal run of consecutive delivered days whose ``compared``
    values are equal; ``valid_to`` is the first day of the next version (null for
    the current one).  ``carried`` columns are taken from the version's first day.
    """
    w = Window.partitionBy(key).orderBy(day)
    state = F.struct(*compared)
    starts = per_day.select(
        key, day, *carried,
        F.when(F.lag(state).over(w).isNull() | ~F.lag(state).over(w).eqNullSafe(state), 1)
        .otherwise(0).alias("__start"),
    ).where(F.col("__start") == 1)
    return starts.select(
        key,
        F.col(day).alias("valid_from"),
        F.lead(day).over(w).alias("valid_to"),
        *carried,
    ).withColumn("is_current", F.col("valid_to").isNull())


def versions_on(
    days: DataFrame, versions: DataFrame, key: str, day: str, carried: Sequence[str], start: str = "valid_from"
) -> DataFrame:
    """``key, day`` rows with ``start`` and ``carried`` of the key's version valid then.

    Days and versions of a key are put in one order, and each version is carried
    forward to the days after it.  No day is paired with all versions of its key, so
    keys with many versions stay cheap.  Days before the first version get nulls.
    """
    begun = versions.select(key, F.col(start).alias(day), F.struct(start, *carried).alias("__version"))
    # On the day it starts, a version comes before the day that asks for it.
    upto = Window.partitionBy(key).orderBy(day, F.col("__version").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    both = begun.unionByName(days.select(key, day), allowMissingColumns=True)
    valid = both.withColumn("__valid", F.last("__version", ignorenulls=True).over(upto))
    return valid.where(F.col("__version").isNull()).select(key, day, "__valid.*")
