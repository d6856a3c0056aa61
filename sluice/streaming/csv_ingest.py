"""Raw CSV transaction files landed into Bronze as they arrive.

The stream carries raw lines, one source file per arriving file, each file
complete.  A micro-batch is parsed exactly as a batch delivery (header names,
quote-aware fields, quarantine of wrong field counts) and written to folders
named after its epoch id, overwritten on replay, so a file lands at most once
even across restarts.  :func:`publish_day` then replaces the day's Bronze
partition with everything landed for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.merge import table_exists
from sluice.plans import banking as B
from sluice.sources.csv_lines import classify_lines, landed_rows, quarantined_lines
from sluice.sources.sinks import export_parquet, write_snapshot
from sluice.streaming.common import file_stream, run_available

RAW_LINE_SCHEMA = "file_path string, line_number bigint, line string, dataset string"
_LANDED_FILES = "file_path string, dataset string, header string, last_line bigint, epoch bigint"


def _not_landed(batch: DataFrame, landing: str, epoch_id: int) -> DataFrame:
    """The lines of a batch that no earlier batch has landed, so that a file sent again
    lands once.  Lines that go on with a file get its header from the batch that had it."""
    lines = batch.dropDuplicates(["file_path", "line_number"])
    if not table_exists(batch.sparkSession, f"{landing}/files"):
        return lines
    files = batch.sparkSession.read.schema(_LANDED_FILES).parquet(f"{landing}/files").where(F.col("epoch") < epoch_id)
    known = files.groupBy("file_path", "dataset").agg(F.min("header").alias("line"), F.max("last_line").alias("last_line"))
    new = lines.join(known.select("file_path", "last_line"), "file_path", "left").where(
        F.col("last_line").isNull() | (F.col("line_number") > F.col("last_line"))
    ).drop("last_line")
    headers = known.join(new.select("file_path").distinct(), "file_path", "left_semi").withColumn("line_number", F.lit(1).cast("bigint"))
    return new.unionByName(headers.drop("last_line"))


def run_csv_ingest(
    spark: SparkSession, raw_path: str, landing: str, checkpoint: str, max_files: int | None = 1
) -> StreamingQuery:
    """Parse and land every raw file not yet processed under ``landing``."""
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(RAW_LINE_SCHEMA)

    def handle(batch: DataFrame, epoch_id: int):
        lines = _not_landed(batch.where(F.col("dataset") == "transactions"), landing, epoch_id).persist()
        classified = classify_lines(lines).persist()
        try:
            export_parquet(landed_rows(classified, B.TRANSACTION_FIELDS), f"{landing}/rows/epoch={epoch_id}")
            export_parquet(quarantined_lines(classified), f"{landing}/quarantine/epoch={epoch_id}")
            files = lines.groupBy("file_path", "dataset").agg(
                F.max(F.when(F.col("line_number") == 1, F.col("line"))).alias("header"), F.max("line_number").alias("last_line")
            )
            # Lines that came before their header were quarantined and count as not landed.
            export_parquet(files.where("header IS NOT NULL"), f"{landing}/files/epoch={epoch_id}")
        finally:
            classified.unpersist()
            lines.unpersist()

    return run_available(file_stream(spark, raw_path, schema, max_files), handle, checkpoint, "csv_ingest")


def read_landed_rows(spark: SparkSession, landing: str) -> DataFrame:
    return spark.read.parquet(f"{landing}/rows").drop("epoch")


def read_landed_quarantine(spark: SparkSession, landing: str) -> DataFrame:
    return spark.read.parquet(f"{landing}/quarantine").drop("epoch")


def publish_day(spark: SparkSession, landing: str, bronze_path: str, run_date: dt.date) -> DataFrame:
    """Replace the ``run_date`` partition of Bronze with all rows landed so far."""
    write_snapshot(read_landed_rows(spark, landing), bronze_path, run_date)
    day = spark.read.parquet(f"{bronze_path}/run_date={run_date.isoformat()}")
    return day.select(*B.TRANSACTION_FIELDS, F.lit(run_date).alias("run_date"))
