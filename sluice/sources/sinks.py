"""Writing tables: snapshot partitions, whole-table replacement and exports.

Every writer replaces exactly what it names: a snapshot writer replaces only its
own day's directory, a table writer the whole table.  Copy-style writers refuse
a destination that overlaps their source.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _norm(path: str) -> str:
    p = path.rstrip("/")
    for scheme in ("file://", "file:"):
        if p.startswith(scheme):
            p = p[len(scheme):]
    return p + "/"


def refuse_overlap(src: str, dst: str) -> None:
    """Raise when ``dst`` is ``src`` or lies inside it, or the other way round."""
    a, b = _norm(src), _norm(dst)
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"destination {dst!r} overlaps source {src!r}")


def write_snapshot(df: DataFrame, path: str, run_date, partition_col: str = "run_date") -> str:
    """Land ``df`` as the ``run_date`` partition of a snapshot table.

    Writes straight into ``<path>/run_date=<day>``, replacing that day and no
    other, so a rerun of the day (even an empty one) leaves other days intact.
    Returns the partition directory.
    """
    day = run_date if isinstance(run_date, str) else run_date.isoformat()
    dt.date.fromisoformat(day)
    target = f"{path.rstrip('/')}/{partition_col}={day}"
    df.drop(partition_col).write.mode("overwrite").parquet(target)
    return target


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    format: str = "parquet",
    rebalance: bool = True,
    compression: str | None = None,
) -> None:
    """Replace a whole table, optionally partitioned.

    Before a partitioned write the rows are rebalanced by the partition columns,
    so each partition directory gets a few full-size files instead of one small
    file per upstream task.  Adaptive execution splits a partition that is too
    large, so a hot year does not land in a single task.
    """
    out = df
    if partition_by and rebalance:
        out = df.hint("rebalance", *partition_by)
    writer = out.write.mode("overwrite").format(format)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def export_parquet(df: DataFrame, output_path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(output_path)


def export_csv(df: DataFrame, output_path: str, single_file: bool = True) -> None:
    """Replace a CSV export with a header line.

    ``single_file`` shuffles the finished rows into one part file.  The work
    before it stays parallel; use it only for small outputs such as aggregates.
    Fields with commas, quotes or line breaks are quoted; a null is written as
    an empty field, so an empty string and a null both read back as null.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(output_path)


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a CSV export written by :func:`export_csv` with its typed schema.

    Quoted fields may span lines, so records are parsed across line breaks."""
    return spark.read.option("header", True).option("multiLine", True).schema(schema).csv(path)


def export_tables(
    spark: SparkSession, src: str, dst: str, names: Sequence[str]
) -> dict[str, tuple[str, str]]:
    """Copy each stored table ``src/<name>`` to ``dst/<name>_parquet`` and
    ``dst/<name>_csv`` without recomputing it; returns the two paths per name."""
    refuse_overlap(src, dst)
    out = {}
    for name in names:
        table = spark.read.parquet(f"{src.rstrip('/')}/{name}")
        pq, csv = f"{dst.rstrip('/')}/{name}_parquet", f"{dst.rstrip('/')}/{name}_csv"
        export_parquet(table, pq)
        export_csv(table, csv)
        out[name] = (pq, csv)
    return out


def convert_table(
    spark: SparkSession,
    src: str,
    dst: str,
    format: str,
    partition_by: Sequence[str] = (),
    src_format: str = "parquet",
) -> None:
    """Rewrite a table in another format (e.g. 'orc', 'delta').

    The format is passed to Spark as given; a format the session cannot write is
    an error, never a silent fallback.  Partition columns of the source become
    ordinary columns unless named again in ``partition_by``.
    """
    refuse_overlap(src, dst)
    table = spark.read.format(src_format).load(src)
    write_table(table, dst, partition_by, format=format, rebalance=bool(partition_by))
