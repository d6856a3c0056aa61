"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream of ``path`` (partition directories included)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_available(stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    """Process everything available now with ``handler(batch, epoch_id)`` and stop."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        .start()
    )
    q.awaitTermination()
    return q


def attempt_dir(root: str, epoch_id: int) -> str:
    """A fresh work folder for one attempt at one micro-batch."""
    return f"{root}/epoch={epoch_id}/{uuid.uuid4().hex[:8]}"
