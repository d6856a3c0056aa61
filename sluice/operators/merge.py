"""Upserting rows into a stored, partitioned Parquet table.

Without a transactional table format, a merge rewrites only the partitions it
touches: the partitions of the incoming rows and those holding current rows of
the incoming keys (a key may move partition when its year is corrected).  The
winners among the stored and incoming rows of the incoming keys are found first;
only partitions in which they change a row are rewritten.  Their merged contents are
staged in a work folder, and then swapped in with a dynamic
partition overwrite; a touched partition left without rows is overwritten with
an empty file.  A note in the table's ``_swap`` folder, which scans pass over,
names the staged copy while it is swapped in; should that stop half way, the next
merge finishes it first.  The winner per key is defined by an order over the rows, so a
merge is idempotent and a rerun after a stop at any point converges to the same
table.  When nothing would change, nothing is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.operators.cleaning import deduplicate

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NOTE = "staged string, emptied array<string>"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (asked of the Hadoop file system the path names)."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))
    except AttributeError:
        try:
            spark.read.format("binaryFile").load(path).limit(1).collect()
            return True
        except Exception:
            return False


def _with_keys_of(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``left`` whose keys (null is one) occur in ``right``, or with ``left_anti`` the others."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        t = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = t if cond is None else cond & t
    return left.join(r, cond, how)


def partition_in(partition_col: str, values) -> Column:
    """A filter on a partition column that Spark prunes statically: only the
    listed partition directories (null meaning the default null partition) are
    read.  The value list is bounded by the table's partition count."""
    present = [v for v in values if v is not None]
    cond = F.col(partition_col).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(partition_col).isNull()
    return cond


def _note_swap(spark: SparkSession, table_path: str, staged: str | None, emptied: Sequence[str] = ()) -> None:
    """Note which copy is being swapped in, or (``None``) that none is.

    A note lost while it is written means the same as none: the swap has then
    either not begun or already ended.
    """
    rows = [] if staged is None else [(staged, list(emptied))]
    spark.createDataFrame(rows, _NOTE).coalesce(1).write.mode("overwrite").parquet(f"{table_path}/_swap")


def _swap_in(table_path: str, after: DataFrame, partition_col: str, emptied: Sequence[str]) -> None:
    """Replace the partitions that ``after`` holds and clear those named in ``emptied``."""
    after.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(table_path)
    none = after.sparkSession.createDataFrame([], after.drop(partition_col).schema)
    for name in emptied:
        none.write.mode("overwrite").parquet(f"{table_path}/{partition_col}={name}")


def finish_swap(spark: SparkSession, table_path: str, schema: StructType, partition_col: str) -> None:
    """Finish a merge into the table that stopped while its partitions were swapped in."""
    if not table_exists(spark, f"{table_path}/_swap"):
        return
    for note in spark.read.schema(_NOTE).parquet(f"{table_path}/_swap").collect():
        after = spark.read.schema(schema).parquet(note["staged"]).select(*schema.names)
        _swap_in(table_path, after, partition_col, note["emptied"])
        _note_swap(spark, table_path, None)


def upsert(
    spark: SparkSession,
    table_path: str,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    partition_col: str,
    work_dir: str,
) -> bool:
    """Merge ``incoming`` into the table at ``table_path``; returns whether the
    table changed.  ``work_dir`` must be a fresh folder for this merge.

    Finding where incoming keys live reads only the key and partition columns
    of the table.  The rows of those keys are then read from the partitions found
    and compared with the winners, so a delivery that changes nothing costs no
    rewrite and leaves the files untouched."""
    columns = incoming.columns
    if not table_exists(spark, table_path):
        deduplicate(incoming, keys, order_by).write.partitionBy(partition_col).parquet(table_path)
        return True
    finish_swap(spark, table_path, incoming.schema, partition_col)

    def stored(path: str) -> DataFrame:
        # With the schema given, a table that an interrupted first write left empty reads as empty.
        return spark.read.schema(incoming.schema).parquet(path).select(*columns)

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return stored(f"{work_dir}/{name}")

    values = lambda df: [r[0] for r in df.select(partition_col).distinct().collect()]
    current = stored(table_path)
    found = current.where(partition_in(partition_col, values(_with_keys_of(current, incoming, keys))))
    old = staged(_with_keys_of(found, incoming, keys), "replaced")
    new = staged(deduplicate(old.unionByName(incoming), keys, order_by), "winners")
    touched = values(new.exceptAll(old).union(old.exceptAll(new)))
    if not touched:
        return False
    there = partition_in(partition_col, touched)
    merged = _with_keys_of(current.where(there), new, keys, "left_anti").union(new.where(there))
    merged.write.partitionBy(partition_col).parquet(f"{work_dir}/merged")
    after = stored(f"{work_dir}/merged")
    kept = values(after)
    emptied = [NULL_PARTITION if v is None else str(v) for v in touched if v not in kept]
    _note_swap(spark, table_path, f"{work_dir}/merged", emptied)
    _swap_in(table_path, after, partition_col, emptied)
    _note_swap(spark, table_path, None)
    return True
