"""Where jobs keep the tables they write when the caller names no location.

A cluster names a shared folder in ``spark.checkpoint.dir``; every executor can
reach it and it survives the loss of any one machine.  Each job run takes a fresh
sub-folder there, so reruns never collide and nothing has to be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when the session names none."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    return base.rstrip("/")


def fresh_root(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/sluice/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, a query's shuffle files go as soon as the query ends.

    Spark otherwise keeps them on the executors' disks until the driver happens to
    collect its garbage, though nothing reads them once the result is stored.
    """
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh shared folder and read it back.

    Used where a job feeds one input into several branches (a self-join, a
    window beside an aggregate): column pruning gives each branch a different
    projection, so Spark cannot reuse a shuffle between them and would compute
    the input once per branch.  The staged copy is columnar, cuts the lineage,
    and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{fresh_root(spark, name)}/table"
    with shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)
