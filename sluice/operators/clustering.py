"""Storing a table so that filters on any of several columns skip most of its files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows drawn to place the borders of the ranges.  They decide how even the files are,
#: not which rows are stored.
SAMPLED_ROWS = 20_000


def _range_of(column: str, sample: list, ranges: int) -> Column:
    """The range that a value lies in, from 0; nulls have the last one to themselves."""
    values = sorted(v for v in sample if v is not None)
    borders = sorted({values[len(values) * k // (ranges - 1)] for k in range(1, ranges - 1)}) if values else []
    above = reduce(Column.__add__, [(F.col(column) >= F.lit(b)).cast("int") for b in borders], F.lit(0))
    return F.when(F.col(column).isNull(), ranges - 1).otherwise(above)


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], ranges: int = 8) -> None:
    """Replace the Parquet table at ``path`` with one file for each cell of a grid.

    Every column is cut into ``ranges`` of about equally many rows, so there are at most
    ``ranges`` to the power of the number of columns files, and a filter on one column
    leaves about one file in ``ranges``.  A frequent value stays in one range, which is
    larger for it.  Take more ranges for larger tables: each file is written by one task.
    """
    sample = df.select(*columns, F.xxhash64(*df.columns).alias("draw")).orderBy("draw").limit(SAMPLED_ROWS).collect()
    cell = F.lit(0)
    for k, column in enumerate(columns):
        cell = cell * ranges + _range_of(column, [row[k] for row in sample], ranges)
    placed = df.withColumn("__cell", cell.cast("int")).repartitionById(ranges ** len(columns), "__cell")
    placed.sortWithinPartitions(*columns).drop("__cell").write.mode("overwrite").parquet(path)
