"""Typing, null filling and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A column spec maps each output column to the expression that types it from the
# raw columns; ``None`` passes the raw column through unchanged.
ColumnSpec = Mapping[str, Callable[[], Column] | None]


def conform(df: DataFrame, spec: ColumnSpec, keep_unlisted: bool = True) -> DataFrame:
    """Type the columns named in ``spec``; unlisted columns pass through at the end.

    All expressions are built over the *raw* columns and applied in one
    projection, so Catalyst collapses them into a single ``Project``.
    """
    typed = [(fn() if fn is not None else F.col(name)).alias(name) for name, fn in spec.items()]
    rest = [F.col(c) for c in df.columns if c not in spec] if keep_unlisted else []
    return df.select(*typed, *rest)


def fill_nulls(df: DataFrame, value, subset: Sequence[str] | None = None) -> DataFrame:
    """``df.na.fill``: a dict fills per column; a number fills every numeric column."""
    if isinstance(value, Mapping):
        return df.na.fill(dict(value))
    if subset is None:
        return df.na.fill(value)
    return df.na.fill(value, list(subset))


def order_terms(df: DataFrame, keys: Sequence[str], first: Sequence[Column]) -> list[Column]:
    """Tie-break order: ``first``, then every other column ascending, nulls last."""
    named = set(keys)
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in named]
    return [*first, *rest]


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per key.

    - no ``keys``: rows equal in every column collapse (``distinct``);
    - ``keys`` only: an arbitrary row per key (``dropDuplicates``);
    - ``keys`` and ``order_by``: the first row of each key in that order.

    A null key is one key.  The ordered form is ``row_number() = 1``, which
    Spark plans with a partial ``WindowGroupLimit`` before the shuffle: each map
    task keeps one row per key, so a key holding a third of all rows still sends
    only one row per task across the network.
    """
    if not keys:
        return df.distinct()
    if not order_by:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rn = "__sluice_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols`` (null is a value)."""
    return df.select(*cols).distinct()
