"""Locating input tables: a source folder holds each table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.sources.tables import read_table


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The input table ``name`` of ``source_dir``."""
    return read_table(spark, table_path(source_dir, name))
