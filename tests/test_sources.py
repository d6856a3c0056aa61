"""Readers and writers: CSV round trips, header checks, snapshot reruns and
inventories of real folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sluice.operators.layout import compact, file_inventory, layout_compare
from sluice.sources.sinks import export_csv, export_parquet, read_csv_export, write_snapshot
from sluice.sources.tables import read_csv, read_table, table_listing
from tests.compare import spark_rows


def test_csv_export_round_trip(spark, tmp_path):
    # Made-up values with commas, quotes, line breaks and nulls.
    rows = [("a,b", 'say "hi"', 1.5), (None, "plain", None), ("multi\nline", "", -2.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    out = str(tmp_path / "csv")
    export_csv(df, out)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    back = read_csv_export(spark, out, "x string, y string, z double")
    want = df.withColumn("y", F.when(F.col("y") != "", F.col("y")))
    assert spark_rows(back) == spark_rows(want)


def test_header_csv_refuses_reordered_files(spark, tmp_path):
    d = tmp_path / "raw"
    d.mkdir()
    (d / "a.csv").write_text("id,amount\nT1,10\n")
    (d / "b.csv").write_text("amount,id\n20,T2\n")
    with pytest.raises(Exception):
        read_csv(spark, str(d), schema="id string, amount string").collect()
    positional = read_csv(spark, str(d), header=False)
    assert positional.columns == ["_c0", "_c1"] and positional.count() == 4


def test_snapshot_rerun_replaces_only_its_day(spark, tmp_path):
    path = str(tmp_path / "bronze")
    day1, day2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    rows = spark.createDataFrame([("T1", "1"), ("T2", "2")], "transaction_id string, amount string")
    write_snapshot(rows, path, day1)
    write_snapshot(rows.limit(1), path, day2)
    write_snapshot(rows.where("transaction_id = 'T2'"), path, day1)
    got = {(r.transaction_id, r.run_date) for r in read_table(spark, path).collect()}
    assert got == {("T2", day1), ("T1", day2)}


def _walk(path):
    files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs
             if f.endswith(".parquet") and not f.startswith((".", "_"))]
    return len(files), sum(os.path.getsize(f) for f in files)


def test_inventory_and_compaction_of_real_folders(spark, tmp_path):
    lake = str(tmp_path)
    df = spark.range(20000).select(
        F.col("id"), (F.col("id") % 3 + 2020).cast("int").alias("year"), F.sha2(F.col("id").cast("string"), 256).alias("h")
    )
    df.repartition(30).write.partitionBy("year").parquet(f"{lake}/silver/main_clean")
    compact(spark, f"{lake}/silver/main_clean", f"{lake}/silver/main_clean_compact", ["year"])
    listing = table_listing(spark, lake, ["silver/main_clean", "silver/main_clean_compact"])
    inv = {r.table_path: (r.files, r.total_bytes) for r in file_inventory(listing).collect()}
    assert inv["silver/main_clean"] == _walk(f"{lake}/silver/main_clean")
    assert inv["silver/main_clean_compact"] == _walk(f"{lake}/silver/main_clean_compact")
    cmp = {r.metric: r for r in layout_compare(listing, "silver/main_clean", "silver/main_clean_compact").collect()}
    assert cmp["files"].decreased and cmp["files"].after == 3
    parts = {r.partition for r in listing.collect()}
    assert parts == {"year=2020", "year=2021", "year=2022"}
    assert spark_rows(read_table(spark, f"{lake}/silver/main_clean_compact")) == spark_rows(
        read_table(spark, f"{lake}/silver/main_clean"))


def test_export_parquet_replaces(spark, tmp_path):
    out = str(tmp_path / "t")
    export_parquet(spark.range(5), out)
    export_parquet(spark.range(2), out)
    assert spark.read.parquet(out).count() == 2
