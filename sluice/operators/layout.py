"""Table layout: file inventories, compaction and hash distribution.

Inventories work on a *listing* -- a table with one row per stored file
(``path``, ``table_path``, ``partition``, ``size_bytes``) -- which may come from a
storage inventory report or from :func:`sluice.sources.tables.list_files`.  The
listing is aggregated like any other table, so millions of files cost one
aggregate, not a driver-side directory walk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.sources.sinks import refuse_overlap, write_table

MIB = 1048576
TARGET_FILE_BYTES = 128 * MIB


def is_data_file(path: Column | str = "path", ext: str = ".parquet") -> Column:
    """A data file ends in ``ext`` and its name starts with neither '_' nor '.'."""
    p = F.col(path) if isinstance(path, str) else path
    name = F.element_at(F.split(p, "/"), -1)
    return p.endswith(ext) & ~name.startswith("_") & ~name.startswith(".")


def data_files(listing: DataFrame) -> DataFrame:
    """Distinct data files of a listing (repeated listing rows count once)."""
    return listing.where(is_data_file()).dropDuplicates(["path"])


def file_inventory(listing: DataFrame) -> DataFrame:
    """Data files and bytes per table, over all partitions; tables listed with
    only non-data files get zeros."""
    tables = listing.select("table_path").distinct()
    files = data_files(listing).groupBy("table_path").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("total_bytes")
    )
    j = tables.join(files, "table_path", "left")
    total = F.coalesce(F.col("total_bytes"), F.lit(0)).cast("bigint")
    return j.select(
        "table_path",
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        total.alias("total_bytes"),
        F.round(total / MIB, 2).alias("total_mib"),
    )


def partition_inventory(listing: DataFrame) -> DataFrame:
    """Data files, empty files and bytes per (table, partition)."""
    return data_files(listing).groupBy("table_path", "partition").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
    ).withColumn("avg_mib", F.round(F.col("total_bytes") / F.col("files") / MIB, 2))


def compaction_plan(listing: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Per (table, partition): files now, bytes, and files after rewriting into
    files of about ``target_bytes``; only partitions that would shrink."""
    inv = partition_inventory(listing)
    after = F.greatest(F.lit(1), F.ceil(F.col("total_bytes") / F.lit(target_bytes))).cast("bigint")
    return inv.select(
        "table_path", "partition", F.col("files").alias("files_before"), "total_bytes",
        after.alias("files_after"),
    ).where(F.col("files_after") < F.col("files_before"))


def layout_compare(listing: DataFrame, before: str, after: str) -> DataFrame:
    """File count and MiB of two tables side by side, with the gain in percent
    and whether each strictly fell (an unchanged value is not a decrease)."""
    inv = file_inventory(listing.where(F.col("table_path").isin(before, after)))
    sides = inv.select(
        F.when(F.col("table_path") == before, "before").otherwise("after").alias("side"),
        F.col("files").cast("double").alias("files"),
        F.col("total_mib").alias("size_mib"),
    )
    long = sides.unpivot(["side"], ["files", "size_mib"], "metric", "value")
    wide = long.groupBy("metric").agg(
        F.coalesce(F.max(F.when(F.col("side") == "before", F.col("value"))), F.lit(0.0)).alias("before"),
        F.coalesce(F.max(F.when(F.col("side") == "after", F.col("value"))), F.lit(0.0)).alias("after"),
    )
    metrics = listing.sparkSession.createDataFrame([("files",), ("size_mib",)], "metric string")
    wide = metrics.join(wide, "metric", "left").na.fill(0.0, ["before", "after"])
    gain = F.when(F.col("before") != 0, (F.col("before") - F.col("after")) / F.col("before") * 100)
    return wide.select("metric", "before", "after", gain.alias("gain_pct"),
                       (F.col("after") < F.col("before")).alias("decreased"))


def distribute(df: DataFrame, n: int, cols: Sequence[str]) -> DataFrame:
    """Hash-distribute rows into ``n`` partitions by ``cols`` (equal keys, null
    included, land in one partition)."""
    return df.repartition(n, *cols)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per non-empty physical partition of ``df``."""
    return df.groupBy(F.spark_partition_id().cast("int").alias("partition_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def compact(
    spark: SparkSession,
    src: str,
    dst: str,
    partition_by: Sequence[str] = (),
    target_bytes: int = TARGET_FILE_BYTES,
    format: str = "parquet",
) -> DataFrame:
    """Rewrite ``src`` into ``dst`` with files of about ``target_bytes``,
    keeping every row; returns the plan used (per partition ``files_before``,
    ``bytes_before`` and ``files_after``).

    The file count per partition comes from the stored sizes (a metadata
    listing, no data read) and never exceeds the present one.  Rows are spread
    over that many buckets per partition by a hash of the whole row, and every
    bucket has a task, and so a file, of its own.  ``src`` is only read and
    ``dst`` may not overlap it: a stop midway leaves the stored table whole, and
    a rerun replaces what was written.
    """
    from sluice.sources.tables import list_files

    refuse_overlap(src, dst)
    table = spark.read.format(format).load(src)
    names = [f"__k_{c}" for c in partition_by]
    folders = [F.regexp_extract("path", rf".*/{c}=([^/]*)/", 1).alias(n) for c, n in zip(partition_by, names)]
    sized = list_files(spark, src, f"*.{format}").select(*folders, "size_bytes").groupBy(*names).agg(
        F.count(F.lit(1)).alias("files_before"), F.sum("size_bytes").alias("bytes_before")
    )
    needed = F.greatest(F.lit(1), F.ceil(F.col("bytes_before") / F.lit(target_bytes)))
    # One row per partition of the table, so numbering the files in one window is cheap.
    so_far = Window.orderBy(*names or [F.lit(1)]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plan = sized.withColumn("files_after", F.least("files_before", needed).cast("bigint")).withColumn(
        "__first", F.sum("files_after").over(so_far) - F.col("files_after")
    )
    total = plan.agg(F.sum("files_after")).first()[0] or 1
    # A missing value is stored under a folder name of its own.  Every task gets the plan: a
    # shuffle by partition would gather the rows of a whole partition in one task.
    keyed = table.withColumns({
        n: F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")) for c, n in zip(partition_by, names)
    }) if names else table
    placed = keyed.join(F.broadcast(plan), names, "left") if names else keyed.withColumns({"__first": F.lit(0), "files_after": F.lit(total)})
    slot = F.col("__first") + F.pmod(F.xxhash64(*table.columns), F.col("files_after"))
    out = placed.withColumn("__slot", slot.cast("int")).repartitionById(int(total), "__slot").select(*table.columns)
    write_table(out, dst, partition_by, format=format, rebalance=False)
    return plan.drop("__first").withColumnsRenamed(dict(zip(names, partition_by)))
