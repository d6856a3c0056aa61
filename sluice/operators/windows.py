"""Ordered per-group computations that stay balanced when one group is huge.

A window partitioned by a key sends the whole key to one task.  When a single
account or client may hold a third of all rows, that task becomes the job.  The
helpers here cut each group into (group, day) pieces, do the ordered work inside
the pieces, and carry what crosses piece boundaries through a small table with
one row per (group, day).  Every shuffle is then keyed by (group, day), and the
only per-group window runs over at most one row per active day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.parsing import exact_add, exact_sum
from sluice.operators.joins import join_null_safe


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` with their 1-based rank.

    Spark plans ``row_number() <= k`` with a partial group limit before the
    shuffle, so each map task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def running_total(
    df: DataFrame,
    group: str,
    day: str,
    tie: str,
    value: str,
    out: str,
) -> DataFrame:
    """``out`` = sum of ``value`` over this row and every earlier row of its group,
    ordered by ``day`` then ``tie`` (nulls first).  Rows with a null ``day`` are
    not ordered and should be removed first.

    Sums are those of ``exact_sum``, returned as double.
    """
    within = Window.partitionBy(group, day).orderBy(F.col(tie).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = df.withColumn("__local", exact_sum(value, within))
    days = df.groupBy(group, day).agg(exact_sum(value).alias("__day_total"))
    before = Window.partitionBy(group).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        group, day, F.coalesce(exact_sum("__day_total", before), F.lit(0.0)).alias("__offset")
    )
    joined = join_null_safe(local, offsets, [group, day])
    return joined.withColumn(out, exact_add(F.col("__local"), F.col("__offset"))).drop(
        "__local", "__offset"
    )


def trailing_day_totals(
    daily: DataFrame, group: str, day: str, span_days: int, sums: dict[str, str]
) -> DataFrame:
    """Per (group, day) row of a daily table, each ``sums`` column summed over the
    ``span_days`` days ending on that day (inclusive).  ``daily`` has one row per
    group and active day, so the per-group window runs over days, not rows."""
    w = (
        Window.partitionBy(group)
        .orderBy(F.unix_date(F.col(day)))
        .rangeBetween(-(span_days - 1), 0)
    )
    kinds = dict(daily.dtypes)
    total = lambda c: exact_sum(c, w) if kinds[c] == "double" else F.sum(c).over(w)
    return daily.select(group, day, *[total(src).alias(dst) for dst, src in sums.items()])


def latest_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Per key, ``values`` of the row that is greatest in ``order`` (nulls lowest).

    ``max_by`` is an ordinary aggregate: it is combined on the map side, so a hot
    key sends one partial row per task.
    """
    pick = F.max_by(F.struct(*values, *order), F.struct(*order))
    return df.groupBy(*keys).agg(pick.alias("__pick")).select(
        *keys, *[F.col(f"__pick.{c}").alias(c) for c in [*order, *values] if c not in keys]
    )


def previous_row(
    df: DataFrame, group: str, day: str, tie: str, cols: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Each row with ``cols`` of the previous row of its group, ordered by ``day``
    then ``tie`` (nulls first); the first row of a group gets nulls.

    Inside a day the previous row comes from a (group, day) window; the first
    row of a day takes the last row of the group's previous active day, found
    through a table with one row per (group, day).
    """
    order = F.col(tie).asc_nulls_first()
    within = Window.partitionBy(group, day).orderBy(order)
    staged = df.select(
        "*",
        *[F.lag(c).over(within).alias(f"{prefix}{c}") for c in cols],
        F.row_number().over(within).alias("__pos"),
    )
    last_of_day = df.groupBy(group, day).agg(
        F.max_by(F.struct(*cols), F.struct(F.col(tie).isNotNull(), F.col(tie))).alias("__last")
    )
    per_group = Window.partitionBy(group).orderBy(day)
    carried = last_of_day.select(
        group, day, F.lag("__last").over(per_group).alias("__carry")
    )
    j = join_null_safe(staged, carried, [group, day])
    first = F.col("__pos") == 1
    return j.select(
        *df.columns,
        *[F.when(first, F.col(f"__carry.{c}")).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in cols],
    )


def nearest_ranks(counts: DataFrame, group: str, value: str, n: str, percents: dict[str, int]) -> DataFrame:
    """Per group, exact nearest-rank percentiles, as one column for each of ``percents``.

    ``counts`` holds how often (``n``) each finite ``value`` occurs in its group.  Totals
    per whole number tell between which two of them a rank lies, and only the values
    there are put in order.  So no task orders a whole group, however many values it has.
    """
    unit = F.floor(value)
    units = counts.groupBy(group, unit.alias("__unit")).agg(F.sum(n).alias("__n"))
    each = Window.partitionBy(group)
    # The smallest rank that is at least this share of all, in whole numbers.
    rank = lambda percent: F.call_function("div", F.col("__total") * percent + 99, F.lit(100))
    wanted = units.select(
        group, "__unit", "__n", F.sum("__n").over(each.orderBy("__unit")).alias("__upto"), F.sum("__n").over(each).alias("__total")
    ).select(
        group, "__unit", (F.col("__upto") - F.col("__n")).alias("__before"), "__upto",
        F.explode(F.array(*(F.struct(F.lit(name).alias("name"), rank(p).alias("rank")) for name, p in percents.items()))).alias("__r"),
    ).where((F.col("__r.rank") > F.col("__before")) & (F.col("__r.rank") <= F.col("__upto")))
    near = join_null_safe(counts.withColumn("__unit", unit), wanted, [group, "__unit"], "inner")
    upto = F.col("__before") + F.sum(n).over(Window.partitionBy(group, "__r.name").orderBy(value))
    reached = near.withColumn("__at", upto).where(F.col("__at") >= F.col("__r.rank"))
    return reached.groupBy(group).agg(*(F.min(F.when(F.col("__r.name") == name, F.col(value))).alias(name) for name in percents))
