"""Silver transactions maintained from the Bronze snapshot stream.

Each micro-batch holds newly landed snapshot files; it is typed and upserted
into the stored Silver table (newest delivery per key wins).  The upsert is
idempotent and order-free, so a batch replayed after a stop, or days arriving
in separate batches, give exactly the table a full rebuild would.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluice.plans.incremental import merge_transactions_day
from sluice.streaming.common import attempt_dir, file_stream, run_available


def run_silver_stream(
    spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str, work_root: str,
    max_files: int | None = 1,
) -> StreamingQuery:
    """Upsert every snapshot file not yet processed into ``silver_path``."""
    schema = spark.read.parquet(bronze_path).schema

    def handle(batch, epoch_id):
        merge_transactions_day(spark, silver_path, batch, attempt_dir(work_root, epoch_id))

    return run_available(file_stream(spark, bronze_path, schema, max_files), handle, checkpoint, "silver")
