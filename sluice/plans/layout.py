"""Storage layout jobs: file inventories and compaction plans from the lake's
file listing, the file-layout comparison of Silver with its converted copy,
hash distribution of Silver by client, and conversion to another format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.parsing import exact_sum
from sluice.operators import layout as L
from sluice.operators.clustering import write_clustered
from sluice.plans import banking as B
from sluice.plans.catalog import source_table
from sluice.plans.silver import SILVER_TRANSACTIONS_SQL, publish_silver, silver_transactions
from sluice.sources.sinks import convert_table
from sluice.workspace import fresh_root

FRAGMENTED_TABLE = "silver/main_clean"
CONVERTED_TABLE = "silver/main_clean_delta"


def listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "table_files")


def file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data files and bytes per table of the lake listing."""
    return L.file_inventory(listing(spark, source_dir))


def partition_file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data files, empty files and bytes per table partition."""
    return L.partition_inventory(listing(spark, source_dir))


def compaction_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partitions that rewriting into ~128 MiB files would shrink."""
    return L.compaction_plan(listing(spark, source_dir))


def cluster_silver_transactions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store Silver in at most 64 files by ranges of date and of client, so that a filter
    on either skips most of them; returns the rows with the ``data_file`` that holds each."""
    root = root or fresh_root(spark, "clustered")
    bronze = source_table(spark, source_dir, "bank_transactions")
    stored = publish_silver(silver_transactions(spark, source_dir), f"{root}/silver/transactions", "silver transactions", bronze)
    path = f"{root}/silver/transactions_clustered"
    write_clustered(stored.select(*B.SILVER_TRANSACTION_COLUMNS), path, ["transaction_date", "client_id"])
    return spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("data_file"))


def compact_by_year(spark: SparkSession, stored: str, compacted: str, target_bytes: int = L.TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite a table stored by year into few files; per year, the files and bytes
    before, the files after, and rows and total amount as read back."""
    plan = L.compact(spark, stored, compacted, ["year"], target_bytes)
    back = spark.read.schema(spark.read.parquet(stored).schema).parquet(compacted).groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), exact_sum("amount").alias("total_amount")
    )
    files = plan.withColumn("year", F.col("year").try_cast("int"))
    return files.join(back, files["year"].eqNullSafe(back["year"]), "left").select(
        files["year"], "files_before", "bytes_before", "files_after", "rows", "total_amount"
    )


def layout_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and MiB of the fragmented Silver table against its converted copy."""
    return L.layout_compare(listing(spark, source_dir), FRAGMENTED_TABLE, CONVERTED_TABLE)


def repartition_by_key(spark: SparkSession, source_dir: str, n: int = 16) -> DataFrame:
    """Rows per partition after hash-distributing Silver by ``client_id``."""
    return L.partition_sizes(L.distribute(silver_transactions(spark, source_dir), n, ["client_id"]))


def convert_table_format(
    spark: SparkSession, source_dir: str, root: str | None = None, format: str = "orc"
) -> DataFrame:
    """Store Silver, rewrite it unpartitioned in ``format`` and read it back."""
    root = root or fresh_root(spark, "convert")
    src, dst = f"{root}/silver/transactions", f"{root}/silver/transactions_{format}"
    publish_silver(silver_transactions(spark, source_dir), src, "silver transactions")
    convert_table(spark, src, dst, format)
    back = spark.read.format(format).load(dst)
    return back.select(*B.SILVER_TRANSACTION_COLUMNS)


CONVERT_TABLE_FORMAT_SQL = SILVER_TRANSACTIONS_SQL

# Data files of the listing, once each, as DuckDB SQL.
_DATA_FILES_SQL = """
SELECT DISTINCT ON (path) * FROM table_files
WHERE path LIKE '%.parquet' AND NOT starts_with(string_split(path, '/')[-1], '_')
  AND NOT starts_with(string_split(path, '/')[-1], '.')
"""

FILE_INVENTORY_SQL = f"""
SELECT t.table_path, COALESCE(f.files, 0) AS files, CAST(COALESCE(f.b, 0) AS BIGINT) AS total_bytes,
  round(COALESCE(f.b, 0) / 1048576, 2) AS total_mib
FROM (SELECT DISTINCT table_path FROM table_files) t
LEFT JOIN (SELECT table_path, count(*) AS files, SUM(size_bytes) AS b FROM ({_DATA_FILES_SQL}) d GROUP BY 1) f
  ON t.table_path = f.table_path
"""

PARTITION_FILE_INVENTORY_SQL = f"""
SELECT table_path, partition, count(*) AS files, count_if(size_bytes = 0) AS empty_files,
  CAST(SUM(size_bytes) AS BIGINT) AS total_bytes, round(SUM(size_bytes) / count(*) / 1048576, 2) AS avg_mib
FROM ({_DATA_FILES_SQL}) d GROUP BY 1, 2
"""

COMPACTION_PLAN_SQL = f"""
SELECT * FROM (
  SELECT table_path, partition, count(*) AS files_before, CAST(SUM(size_bytes) AS BIGINT) AS total_bytes,
    CAST(greatest(1, ceil(SUM(size_bytes) / 134217728)) AS BIGINT) AS files_after
  FROM ({_DATA_FILES_SQL}) d GROUP BY 1, 2) p
WHERE files_after < files_before
"""

LAYOUT_COMPARE_SQL = f"""
WITH inv AS ({FILE_INVENTORY_SQL}),
s AS (SELECT
  COALESCE(max(CASE WHEN table_path = '{FRAGMENTED_TABLE}' THEN files END), 0) AS bf,
  COALESCE(max(CASE WHEN table_path = '{CONVERTED_TABLE}' THEN files END), 0) AS af,
  COALESCE(max(CASE WHEN table_path = '{FRAGMENTED_TABLE}' THEN total_mib END), 0) AS bm,
  COALESCE(max(CASE WHEN table_path = '{CONVERTED_TABLE}' THEN total_mib END), 0) AS am FROM inv)
SELECT 'files' AS metric, CAST(bf AS DOUBLE) AS before, CAST(af AS DOUBLE) AS after,
  CASE WHEN bf <> 0 THEN (bf - af) / bf * 100 END AS gain_pct, af < bf AS decreased FROM s
UNION ALL
SELECT 'size_mib', CAST(bm AS DOUBLE), CAST(am AS DOUBLE),
  CASE WHEN bm <> 0 THEN (bm - am) / bm * 100 END, am < bm FROM s
"""
