"""Physical plans: pruned and filtered scans, one scan for suites and grains,
broadcast only when asked, and no Python evaluation in the jobs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sluice.operators.aggregates import all_period_totals
from sluice.operators.joins import join_dimension
from sluice.operators.quality import run_rules
from sluice.plans import analytics, banking as B, gold, history, silver
from sluice.sources.sinks import write_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text: str) -> int:
    return len(re.findall(r"FileScan parquet", text))


@pytest.fixture(scope="module")
def stored(spark, sf, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stored"))
    write_table(silver.silver_transactions(spark, sf), f"{root}/tx", ["year"])
    write_table(silver.silver_clients(spark, sf), f"{root}/cl", ["year"])
    tx, cl = spark.read.parquet(f"{root}/tx"), spark.read.parquet(f"{root}/cl")
    write_table(B.enrich_transactions(tx, cl), f"{root}/joined", ["year"])
    return root


def test_enrichment_reads_four_client_columns(spark, stored):
    e = B.enrich_transactions(spark.read.parquet(f"{stored}/tx"), spark.read.parquet(f"{stored}/cl"))
    assert "ReadSchema: struct<client_id:string,loan_flag:int,contact:string,created_at:date>" in plan(e)


def test_quality_suite_scans_once(spark, stored):
    joined = spark.read.parquet(f"{stored}/joined")
    assert scans(plan(run_rules(joined, B.quality_rules()))) == 1


def test_three_grains_scan_once(spark, stored):
    joined = spark.read.parquet(f"{stored}/joined")
    p = plan(all_period_totals(joined, B.period_measures()))
    assert scans(p) == 1 and "Expand" in p


def test_partition_and_data_filters_reach_the_scan(spark, stored):
    df = spark.read.parquet(f"{stored}/tx").where((F.col("year") == 2024) & (F.col("amount") > 1000)).select(
        "transaction_id", "amount")
    p = plan(df)
    assert "PartitionFilters: [isnotnull(year" in p and "(year#" in p
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,1000.0)]" in p
    assert "ReadSchema: struct<transaction_id:string,amount:double>" in p


def test_broadcast_only_when_asked(spark, stored):
    tx, cl = spark.read.parquet(f"{stored}/tx"), spark.read.parquet(f"{stored}/cl")
    forced = join_dimension(tx, cl.select("client_id", "contact"), ["client_id"], broadcast=True)
    assert "BroadcastHashJoin" in plan(forced)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        free = join_dimension(tx, cl.select("client_id", "contact"), ["client_id"])
        free.write.format("noop").mode("overwrite").save()
        assert "BroadcastHashJoin" not in plan(free)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [
    silver.clean_silver_transactions, gold.gold_period_totals, gold.quality_report_run,
    analytics.running_amount_per_account, analytics.top_clients_by_month, history.client_history_validity,
])
def test_jobs_stay_in_the_jvm(spark, sf, job):
    p = plan(job(spark, sf))
    assert not any(node in p for node in PYTHON_NODES)


def test_dedup_limits_before_the_shuffle(spark, sf):
    p = plan(silver.silver_transactions(spark, sf))
    lines = p.splitlines()
    idx_partial = next(i for i, l in enumerate(lines) if "WindowGroupLimit" in l and "Partial" in l)
    idx_exchange = max(i for i, l in enumerate(lines) if "Exchange hashpartitioning(transaction_id" in l)
    assert idx_partial > idx_exchange
