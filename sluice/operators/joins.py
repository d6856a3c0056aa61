"""Joins of a fact table to a dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prefix_collisions(
    dim: DataFrame, fact: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Rename the dimension's non-key columns that the fact also has (``year`` →
    ``client_year``), so a join never yields two columns of one name."""
    clash = {c: f"{prefix}{c}" for c in dim.columns if c in fact.columns and c not in keys}
    return dim.withColumnsRenamed(clash) if clash else dim


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "left",
    broadcast: bool | None = None,
) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on ``on``; null keys match nothing.

    ``broadcast=None`` leaves the strategy to Spark: adaptive execution switches
    to a broadcast only when the dimension's measured size is under the
    session's threshold, and otherwise keeps a shuffle join whose skewed
    partitions it splits.  ``True`` forces a broadcast; use it only for a
    dimension whose size is bounded.
    """
    right = F.broadcast(dim) if broadcast else dim
    return fact.join(right, list(on), how)


def left_anti(fact: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``fact`` whose non-null key has no match in ``dim``."""
    cond = F.lit(True)
    for k in on:
        cond = cond & fact[k].isNotNull()
    return fact.where(cond).join(dim.select(*on).distinct(), list(on), "left_anti")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (``<=>``).

    Spark still plans this as a hash-partitioned equi-join; the result keeps the
    left side's key columns and the right side's other columns.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])
