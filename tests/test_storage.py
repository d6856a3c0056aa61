"""Clustered files, snapshots of changing form, and the wide client table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.operators.clustering import write_clustered
from sluice.plans import gold, layout
from sluice.plans.silver import CLEAN_SILVER_TRANSACTIONS_SQL
from sluice.sources.snapshots import read_snapshots
from tests.compare import assert_same


def _share_read(rows, column):
    """The share of rows in the files whose range holds a value, over all its values."""
    files = rows.groupBy("data_file").agg(F.min(column).alias("least"), F.max(column).alias("most"), F.count("*").alias("n"))
    values = rows.select(column).where(F.col(column).isNotNull()).distinct()
    read = values.join(F.broadcast(files), F.col(column).between(F.col("least"), F.col("most"))).groupBy(column).agg(F.sum("n").alias("n"))
    return read.agg(F.avg("n")).first()[0] / rows.count()


def test_clustered_silver_keeps_its_rows_and_skips_files(spark, sf, duck):
    rows = layout.cluster_silver_transactions(spark, sf).cache()
    assert_same(rows.drop("data_file"), duck, CLEAN_SILVER_TRANSACTIONS_SQL)
    assert rows.select("data_file").distinct().count() <= 64
    assert _share_read(rows, "transaction_date") < 0.25
    assert _share_read(rows, "client_id") < 0.25


def test_frequent_values_and_nulls_leave_the_others_quick_to_find(spark, tmp_path):
    value = F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 3 == 1, "v050").otherwise(F.format_string("v%03d", F.col("id") % 101))
    table = spark.range(6000).select("id", value.alias("a"), F.when(F.col("id") % 2 == 0, F.col("id") % 300).alias("b"))
    write_clustered(table, str(tmp_path / "t"), ["a", "b"])
    rows = spark.read.parquet(str(tmp_path / "t")).select("*", F.col("_metadata.file_name").alias("data_file"))
    assert rows.count() == 6000 and rows.where("a IS NULL").count() == 2000
    assert _share_read(rows, "a") < 1 / 3 and _share_read(rows, "b") < 1 / 3
    write_clustered(table.limit(0), str(tmp_path / "t"), ["a", "b"])
    assert spark.read.schema(table.schema).parquet(str(tmp_path / "t")).count() == 0


def test_snapshots_with_other_columns_and_types(spark, tmp_path):
    path, wanted = str(tmp_path / "s"), spark.range(0).selectExpr("id AS n", "CAST(id AS STRING) AS name", "DATE '2026-01-01' AS run_date").schema
    spark.sql("SELECT CAST(1 AS SMALLINT) AS N").write.parquet(f"{path}/run_date=2026-01-01")
    spark.sql("SELECT 'x' AS name, 2 AS n, 3 AS more").write.parquet(f"{path}/run_date=2026-01-02")
    assert sorted((r.n, r.name, str(r.run_date)) for r in read_snapshots(spark, path, wanted).collect()) == [(1, None, "2026-01-01"), (2, "x", "2026-01-02")]
    spark.sql("SELECT '7' AS n").write.parquet(f"{path}/run_date=2026-01-03")
    with pytest.raises(ValueError, match="column n of run_date=2026-01-03 is string, not bigint"):
        read_snapshots(spark, path, wanted)


def test_transactions_with_client_profile(spark, sf, duck):
    assert_same(gold.transactions_with_client_profile(spark, sf), duck, gold.TRANSACTIONS_WITH_CLIENT_PROFILE_SQL)
