"""The end-to-end day against reference SQL; reruns and resumes give the same layers."""

from __future__ import annotations

from sluice.plans import end_to_end as E
from sluice.plans.catalog import source_table
from sluice.plans.pipeline import run_pipeline, stage_log_table
from sluice.plans.runlog import STAGES
from tests.compare import assert_same, spark_rows


def test_matches_reference_sql(spark, sf, duck):
    assert_same(E.run_end_to_end(spark, sf), duck, E.RUN_END_TO_END_SQL)


def _args(spark, sf):
    return (source_table(spark, sf, "raw_csv_lines"), source_table(spark, sf, "bank_transactions"),
            source_table(spark, sf, "bank_clients"))


def _layers(spark, root):
    names = ["bronze/transactions", "bronze/clients", "silver/transactions", "silver/clients",
             "silver/joined", "gold/transactions_mart", "gold/aggregates/daily"]
    out = {n: spark_rows(spark.read.parquet(f"{root}/{n}")) for n in names}
    report = spark.read.parquet(f"{root}/quality/report/parquet").drop("run_id", "timestamp")
    out["report"] = spark_rows(report)
    return out


def test_rerun_and_resume_give_identical_layers(spark, sf, tmp_path):
    root = str(tmp_path / "lake")
    run_pipeline(spark, *_args(spark, sf), root, run_id="r1")
    first = _layers(spark, root)
    run_pipeline(spark, *_args(spark, sf), root, run_id="r2")
    assert _layers(spark, root) == first

    other = str(tmp_path / "lake2")
    run_pipeline(spark, *_args(spark, sf), other, run_id="s1", stop_after="enrichment")
    run_pipeline(spark, *_args(spark, sf), other, run_id="s1")
    assert _layers(spark, other) == first
    log = stage_log_table(spark, other)
    starts = log.where("run_id = 's1' AND event = 'start'").groupBy("stage").count().collect()
    assert {r.stage: r["count"] for r in starts} == {s: 1 for s in STAGES}
    ends = log.where("run_id = 's1' AND event = 'end' AND stage = 'silver_clean'").first()
    assert ends.rows == spark.read.parquet(f"{other}/silver/transactions").count()


def test_quality_gate_keeps_earlier_gold(spark, sf, tmp_path):
    root = str(tmp_path / "lake")
    assert run_pipeline(spark, *_args(spark, sf), root, run_id="g1", gate_on_quality=True) is None
    import os
    assert not os.path.exists(f"{root}/gold")
    assert os.path.exists(f"{root}/quality/report/parquet")
