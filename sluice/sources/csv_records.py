"""Records of CSV files whose quoted fields may hold line breaks.

Whether a line begins a record depends on all quotes before it in the file: it does
if their number is even.  Files are still read in pieces by many tasks.  Each block of
lines in a piece counts its lines and quotes; sums over the blocks of a file, of which
there are few, tell each block what came before it.  So the lines of a large file stay
spread over many tasks, and only records of several lines are put together.  A quote
that nothing closes makes the rest of its file one record, which must then fit into a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: The most lines of a file that one window sorts.
BLOCK_LINES = 50_000


def physical_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the files under ``path`` with ``file_path``, the ``piece`` of the file
    (its first byte) and the ``place`` among the lines of a piece, besides the partition
    columns of the folder.  Only line feeds end a line."""
    read = spark.read.option("lineSep", "\n").text(path)
    return read.withColumns({
        "file_path": F.col("_metadata.file_path"), "piece": F.col("_metadata.file_block_start"), "place": F.monotonically_increasing_id(),
    }).withColumnRenamed("value", "line")


def csv_records(lines: DataFrame) -> DataFrame:
    """One row per record: ``file_path``, ``line_number`` of its first line, ``line`` (its
    whole text) and all other columns of ``lines``, which must be the same throughout a file."""
    block, others = ["file_path", "piece", "block"], [c for c in lines.columns if c not in ("file_path", "piece", "place", "line")]
    so_far = Window.partitionBy(*block).orderBy("place")
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.withColumns({
        "quotes": F.length("line") - F.length(F.replace("line", F.lit('"'))), "block": F.floor(F.col("place") / BLOCK_LINES),
    }).withColumns({
        "quotes_before": F.coalesce(F.sum("quotes").over(earlier), F.lit(0)), "n": F.row_number().over(so_far),
    })
    even = F.col("quotes_before") % 2 == 0
    # The last line of each block that begins a record: if the block begins outside quotes, and if inside.
    blocks = counted.groupBy(*block).agg(
        F.sum("quotes").alias("all_quotes"), F.count("*").alias("all_lines"),
        F.max(F.when(even, F.col("n"))).alias("outside"), F.max(F.when(~even, F.col("n"))).alias("inside"),
    )
    before = Window.partitionBy("file_path").orderBy("piece", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumns({
        "quotes_earlier": F.coalesce(F.sum("all_quotes").over(before), F.lit(0)), "lines_earlier": F.coalesce(F.sum("all_lines").over(before), F.lit(0)),
    }).withColumn("last", F.col("lines_earlier") + F.when(F.col("quotes_earlier") % 2 == 0, F.col("outside")).otherwise(F.col("inside")))
    offsets = offsets.select(*block, "quotes_earlier", "lines_earlier", F.last("last", ignorenulls=True).over(before).alias("begun"))
    begins = (F.col("quotes_before") + F.col("quotes_earlier")) % 2 == 0
    placed = counted.join(offsets, block).withColumns({"line_number": F.col("n") + F.col("lines_earlier"), "begins": begins})
    whole = F.col("begins") & (F.col("quotes") % 2 == 0)
    first = F.coalesce(F.last(F.when(F.col("begins"), F.col("line_number")), ignorenulls=True).over(so_far), "begun")
    parts = placed.withColumn("first", first).where(~whole)
    joined = parts.groupBy("file_path", F.col("first").alias("line_number"), *others).agg(
        F.array_sort(F.collect_list(F.struct("line_number", "line"))).alias("parts")
    ).withColumn("line", F.array_join("parts.line", "\n"))
    columns = ["file_path", "line_number", "line", *others]
    return placed.where(whole).select(*columns).union(joined.select(*columns))
