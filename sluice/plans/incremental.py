"""Merging one landed day into stored Silver transactions, and reading stored Gold.

Merging the same day twice changes nothing, and days merged one by one give the same
table as a full rebuild.  ``plans.lake`` keeps all later tables up to date as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.aggregates import LEVELS, as_levelled
from sluice.operators.merge import upsert
from sluice.plans import banking as B


def merge_transactions_day(spark: SparkSession, silver_path: str, bronze_day: DataFrame, work_dir: str) -> bool:
    """Type one landed day of transactions and upsert it into stored Silver."""
    typed = B.conform_transactions(bronze_day)
    order = B.newest_first(B.SILVER_TRANSACTION_COLUMNS, "transaction_id")
    return upsert(spark, silver_path, typed, ["transaction_id"], order, "year", work_dir)


def read_gold(spark: SparkSession, gold_dir: str) -> DataFrame:
    """The stored Gold grains in the combined ``level`` shape."""
    out = None
    for level in LEVELS:
        part = as_levelled(spark.read.parquet(f"{gold_dir}/aggregates/{level}"), level)
        out = part if out is None else out.unionByName(part)
    return out
