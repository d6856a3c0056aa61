"""Layout and run-log jobs against reference SQL; compaction and distribution laws."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from sluice.operators import layout
from sluice.operators.layout import compact
from sluice.operators.windows import nearest_ranks
from sluice.plans import layout as LY
from sluice.plans import runlog as RL
from sluice.plans.silver import silver_transactions
from sluice.sources.sinks import convert_table
from tests.compare import assert_same, spark_rows

CASES = [
    ("file_inventory", LY.file_inventory, LY.FILE_INVENTORY_SQL),
    ("partition_file_inventory", LY.partition_file_inventory, LY.PARTITION_FILE_INVENTORY_SQL),
    ("compaction_plan", LY.compaction_plan, LY.COMPACTION_PLAN_SQL),
    ("layout_compare", LY.layout_compare, LY.LAYOUT_COMPARE_SQL),
    ("convert_table_format", LY.convert_table_format, LY.CONVERT_TABLE_FORMAT_SQL),
    ("stage_metrics_report", RL.stage_metrics_report, RL.STAGE_METRICS_REPORT_SQL),
    ("restart_failed_runs", RL.restart_failed_runs, RL.RESTART_FAILED_RUNS_SQL),
    ("run_status_audit", RL.run_status_audit, RL.RUN_STATUS_AUDIT_SQL),
    ("stage_duration_stats", RL.stage_duration_stats, RL.STAGE_DURATION_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, job, sql):
    assert_same(job(spark, sf), duck, sql)


def test_percentiles_are_the_nearest_ranks(spark):
    draw = random.Random(5)
    groups = {None: [3.25], "one value": [-1.5] * 40, "many": [draw.choice([draw.uniform(-3, 3), 0.5, 1e6]) for _ in range(999)]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    percents = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    found = nearest_ranks(rows.groupBy("g", "v").agg(F.count("*").alias("n")), "g", "v", "n", percents)
    want = {g: tuple(sorted(v)[-(-len(v) * p // 100) - 1] for p in percents.values()) for g, v in groups.items()}
    assert {r.g: tuple(r)[1:] for r in found.collect()} == want


def test_repartition_by_key_laws(spark, sf):
    out = LY.repartition_by_key(spark, sf)
    rows = out.collect()
    assert len(rows) <= 16 and all(0 <= r.partition_id < 16 for r in rows)
    assert sum(r.rows for r in rows) == silver_transactions(spark, sf).count()
    placed = LY.L.distribute(silver_transactions(spark, sf), 16, ["client_id"]).select(
        "client_id", F.spark_partition_id().alias("p")
    )
    assert placed.groupBy("client_id").agg(F.count_distinct("p").alias("n")).where("n > 1").count() == 0


def _data_files(path):
    return [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs
            if f.endswith(".parquet") and not f.startswith((".", "_"))]


def test_compaction_keeps_rows_in_fewer_files(spark, sf, tmp_path):
    src, dst = str(tmp_path / "fragmented"), str(tmp_path / "compacted")
    tx = silver_transactions(spark, sf)
    tx.repartition(40).write.partitionBy("year").parquet(src)
    compact(spark, src, dst, ["year"], target_bytes=64 * 1024 * 1024)
    before, after = _data_files(src), _data_files(dst)
    assert len(after) < len(before)
    assert spark_rows(spark.read.parquet(dst)) == spark_rows(spark.read.parquet(src))
    with pytest.raises(ValueError):
        compact(spark, src, f"{src}/inside", ["year"])


def test_compaction_writes_the_planned_files(spark, tmp_path):
    src, dst = str(tmp_path / "in"), str(tmp_path / "out")
    rows = spark.range(9000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).cast("int").alias("year"))
    rows.repartition(12).write.partitionBy("year").parquet(src)
    plan = {r.year: r for r in compact(spark, src, dst, ["year"], target_bytes=5000).collect()}
    assert len(plan) == 3 and all(1 < r.files_after < r.files_before for r in plan.values())
    for year, planned in plan.items():
        assert len(_data_files(f"{dst}/year={year}")) == planned.files_after
    assert spark_rows(spark.read.parquet(dst)) == spark_rows(spark.read.parquet(src))
    whole = compact(spark, src, f"{dst}-whole").first()
    assert whole.files_after == len(_data_files(f"{dst}-whole")) == 1


def test_convert_refuses_overlap_and_unknown_format(spark, sf, tmp_path):
    src = str(tmp_path / "t")
    silver_transactions(spark, sf).write.parquet(src)
    with pytest.raises(ValueError):
        convert_table(spark, src, src, "orc")
    with pytest.raises(Exception):
        convert_table(spark, src, str(tmp_path / "d"), "no_such_format")


def test_compaction_gathers_no_partition_in_one_task(spark, tmp_path, monkeypatch):
    spark.range(40).selectExpr("id", "id % 2 AS year").write.partitionBy("year").parquet(f"{tmp_path}/src")
    written, write = [], layout.write_table
    monkeypatch.setattr(layout, "write_table", lambda df, *a, **k: written.append(df) or write(df, *a, **k))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        compact(spark, f"{tmp_path}/src", f"{tmp_path}/dst", ["year"])
        plan = written[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert spark.read.parquet(f"{tmp_path}/dst").count() == 40
