"""Rule violations counted per arriving snapshot batch.

Each micro-batch is typed (no deduplication) and counted per ``run_date``;
the counts of a batch are written to a folder named after its epoch id, so a
replay overwrites rather than adds.  Repeated ids are counted within a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.plans import banking as B
from sluice.sources.sinks import export_parquet
from sluice.streaming.common import file_stream, run_available


def batch_counts(typed: DataFrame) -> DataFrame:
    """Per run_date: rows, null ids, null client ids, negative amounts, null
    dates, year mismatches and ids seen more than once."""
    per_key = typed.groupBy("run_date", "transaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("client_id").isNull()).alias("nc"),
        F.count_if(F.col("amount") < 0).alias("neg"),
        F.count_if(F.col("transaction_date").isNull()).alias("nd"),
        F.count_if(F.year("transaction_date") != F.col("year")).alias("ym"),
    )
    return per_key.groupBy("run_date").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("transaction_id").isNull(), F.col("n")).otherwise(0)).alias("null_ids"),
        F.sum("nc").alias("null_client_ids"),
        F.sum("neg").alias("negative_amounts"),
        F.sum("nd").alias("null_dates"),
        F.sum("ym").alias("year_mismatches"),
        F.count_if(F.col("transaction_id").isNotNull() & (F.col("n") > 1)).alias("repeated_ids"),
    ).select(
        "run_date", *[F.col(c).cast("bigint") for c in
                      ("rows", "null_ids", "null_client_ids", "negative_amounts", "null_dates",
                       "year_mismatches", "repeated_ids")]
    )


def run_quality_counts(
    spark: SparkSession, bronze_path: str, out: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    schema = spark.read.parquet(bronze_path).schema

    def handle(batch: DataFrame, epoch_id: int):
        export_parquet(batch_counts(B.conform_transactions(batch)), f"{out}/epoch={epoch_id}")

    return run_available(file_stream(spark, bronze_path, schema, max_files), handle, checkpoint, "quality")


def counts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).drop("epoch")
