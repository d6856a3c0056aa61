"""Grouped totals over calendar grains, key statistics and samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.calendar import iso_week, iso_year

Measures = Mapping[str, Column]

# Key columns of each grain, in output order.
GRAIN_KEYS = {
    "daily": ("transaction_date",),
    "weekly": ("year", "week"),
    "monthly": ("year", "month"),
}
LEVELS = tuple(GRAIN_KEYS)
ALL_KEYS = ("transaction_date", "year", "week", "month")


def _with_parts(df: DataFrame, date_col: str, week: str = "week", month: str = "month") -> DataFrame:
    return df.withColumns({week: iso_week(date_col), month: F.month(date_col).cast("int")})


def period_totals(
    df: DataFrame,
    level: str,
    measures: Measures,
    date_col: str = "transaction_date",
    year_col: str = "year",
    iso_year_weeks: bool = False,
) -> DataFrame:
    """Measures per calendar period of one grain.

    ``daily`` groups by the date; ``weekly`` by the stored year and the ISO week
    of the date (or, with ``iso_year_weeks``, by the ISO week-year, so a week
    spanning New Year stays whole); ``monthly`` by the stored year and calendar
    month.  A null key is its own group and periods without rows get no row.
    Spark plans a partial aggregate before the shuffle, so only one row per
    period and task moves.
    """
    week_year = iso_year(date_col) if iso_year_weeks else F.col(year_col)
    keys = {
        "daily": [F.col(date_col).alias("transaction_date")],
        "weekly": [week_year.alias("year"), iso_week(date_col).alias("week")],
        "monthly": [F.col(year_col).alias("year"), F.month(date_col).cast("int").alias("month")],
    }[level]
    return df.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()])


def all_period_totals(
    df: DataFrame,
    measures: Measures,
    date_col: str = "transaction_date",
    year_col: str = "year",
) -> DataFrame:
    """The three grains in one pass, labelled by ``level``.

    Grouping sets expand each row once per grain before the partial aggregate,
    so the input is scanned once and shuffled once for all three.  Levels are
    told apart by ``grouping_id()``, never by null keys, because a null date or
    year is a real group.
    """
    base = df.select(
        F.col(date_col).alias("transaction_date"),
        F.col(year_col).alias("year"),
        iso_week(date_col).alias("week"),
        F.month(date_col).cast("int").alias("month"),
        *[F.col(c) for c in df.columns if c not in (date_col, year_col)],
    )
    sets = [["transaction_date"], ["year", "week"], ["year", "month"]]
    agg = base.groupingSets(sets, *ALL_KEYS).agg(
        F.grouping_id().alias("__gid"), *[m.alias(n) for n, m in measures.items()]
    )
    # grouping_id bits, highest first: transaction_date, year, week, month (1 = not grouped).
    level = (
        F.when(F.col("__gid") == 0b0111, "daily")
        .when(F.col("__gid") == 0b1001, "weekly")
        .when(F.col("__gid") == 0b1010, "monthly")
    )
    return agg.select(level.alias("level"), *ALL_KEYS, *measures.keys())


def grain_rows(totals: DataFrame, level: str) -> DataFrame:
    """One grain of :func:`all_period_totals`, with only its own key columns."""
    measures = [c for c in totals.columns if c not in ("level", *ALL_KEYS)]
    return totals.where(F.col("level") == level).select(*GRAIN_KEYS[level], *measures)


def as_levelled(grain: DataFrame, level: str) -> DataFrame:
    """A stored grain back in the combined ``level, date, year, week, month`` shape."""
    types = {"transaction_date": "date", "year": "int", "week": "int", "month": "int"}
    measures = [c for c in grain.columns if c not in ALL_KEYS]
    keys = [
        (F.col(k) if k in GRAIN_KEYS[level] else F.lit(None)).cast(types[k]).alias(k)
        for k in ALL_KEYS
    ]
    return grain.select(F.lit(level).alias("level"), *keys, *measures)


def iso_week_totals(df: DataFrame, measures: Measures, date_col: str = "transaction_date") -> DataFrame:
    """Measures per ISO week keyed by the ISO week-year, so year-end weeks stay whole."""
    return df.groupBy(
        iso_year(date_col).alias("iso_year"), iso_week(date_col).alias("week")
    ).agg(*[m.alias(n) for n, m in measures.items()])


def duplicate_keys(df: DataFrame, keys: Sequence[str], extra: Measures | None = None) -> DataFrame:
    """Key values found on more than one row, with ``rows``; null is a key value."""
    aggs = [F.count(F.lit(1)).alias("rows"), *[m.alias(n) for n, m in (extra or {}).items()]]
    return df.groupBy(*keys).agg(*aggs).where(F.col("rows") > 1)


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the table's row count as ``rows``."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column] | None = None) -> DataFrame:
    """``n`` rows; with an order, the first ``n`` in it (a top-k, no full sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
