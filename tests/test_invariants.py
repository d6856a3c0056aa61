"""Invariants over the sf0.01 tables: grains agree, the join keeps every
transaction, and results do not depend on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.operators.aggregates import all_period_totals
from sluice.plans import banking as B
from sluice.plans.gold import enriched
from sluice.plans.silver import bronze_clients, bronze_transactions, silver_transactions
from tests.compare import spark_rows


def test_three_grains_have_equal_grand_totals(spark, sf):
    totals = all_period_totals(enriched(spark, sf), B.period_measures())
    per_level = totals.groupBy("level").agg(
        F.sum("nb_transactions").alias("n"), F.sum("total_amount").alias("amount"),
        F.sum("high_value_count").alias("hv"),
    ).collect()
    assert len(per_level) == 3
    first = per_level[0]
    for r in per_level[1:]:
        assert (r.n, r.hv) == (first.n, first.hv) and abs(r.amount - first.amount) < 1e-6


def test_join_keeps_every_transaction(spark, sf):
    assert enriched(spark, sf).count() == silver_transactions(spark, sf).count()


def test_results_do_not_depend_on_partitioning(spark, sf):
    tx, cl = bronze_transactions(spark, sf), bronze_clients(spark, sf)
    a = all_period_totals(B.enrich_transactions(B.silver_transactions(tx), B.silver_clients(cl)),
                          B.period_measures())
    tx2 = tx.repartition(13, F.rand(11))
    cl2 = cl.repartition(3, F.rand(5))
    b = all_period_totals(B.enrich_transactions(B.silver_transactions(tx2), B.silver_clients(cl2)),
                          B.period_measures())
    assert spark_rows(a, places=10) == spark_rows(b, places=10)
