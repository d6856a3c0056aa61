"""Profiles and restatements of deliveries against reference SQL, and pseudonymised tables.
Rows built here are made up for the tests."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from sluice.functions.pseudonyms import hmac_sha256, pseudonym
from sluice.plans import integrity, restatements, sharing
from sluice.plans.silver import silver_clients, silver_transactions
from tests.compare import assert_same, spark_rows

CASES = [
    ("profile_deliveries", integrity.profile_deliveries, integrity.PROFILE_DELIVERIES_SQL),
    ("gold_restatements_by_delivery", restatements.gold_restatements_by_delivery, restatements.GOLD_RESTATEMENTS_BY_DELIVERY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, job, sql):
    assert_same(job(spark, sf), duck, sql)


def test_a_profile_by_hand(spark):
    rows = [(1, "b", None), (1, "a", None), (1, "é\U0001f600", None), (1, " \t\n", None), (1, "", None), (1, None, None), (2, "x", "y"), (2, "x", None)]
    found = integrity.column_profiles(spark.createDataFrame(rows, "day int, v string, w string"), "day")
    assert {tuple(r) for r in found.collect()} == {
        (1, "v", 6, 1, 2, 5, 0, 3, "", 1), (1, "w", 6, 6, 0, 0, None, None, None, 0),
        (2, "v", 2, 0, 0, 1, 1, 1, "x", 2), (2, "w", 2, 1, 0, 1, 1, 1, "y", 1),
    }


def test_a_total_carries_over_to_the_next_restatement(spark, sf):
    last = {}
    for r in restatements.gold_restatements_by_delivery(spark, sf).orderBy("run_date").collect():
        assert r.entered + r.departed + r.amount_changed > 0
        assert last.get((r.year, r.month), r.total_before) == r.total_before
        last[r.year, r.month] = r.total_after


def test_pseudonyms_equal_the_standard_keyed_hash(spark):
    texts = ["", "C1", "C1 ", "é" * 99, None]
    for key in (b"k", b"long key" * 20):
        for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", hmac_sha256(F.col("t"), key).alias("h")).collect():
            assert r.h == (None if r.t is None else hmac.new(key, r.t.encode(), hashlib.sha256).hexdigest())
    with pytest.raises(ValueError):
        pseudonym(F.col("t"), "client", "")


def test_shared_tables_join_as_the_originals_do(spark, sf, tmp_path):
    share = lambda name, secret: sharing.share_pseudonymised_silver(spark, sf, str(tmp_path / name), secret)
    shared, original = share("a", "one"), silver_transactions(spark, sf)
    clients = spark.read.parquet(str(tmp_path / "a/shared/clients"))
    kept = [c for c in original.columns if c not in sharing.IDENTIFIERS]
    assert shared.columns == original.columns and spark_rows(shared.select(kept)) == spark_rows(original.select(kept))
    joined = lambda tx, cl: spark_rows(tx.join(cl, "client_id").groupBy(tx.amount, cl.age).count())
    assert joined(shared, clients) == joined(original, silver_clients(spark, sf))
    for c in sharing.IDENTIFIERS:
        sizes = lambda df: spark_rows(df.groupBy(c).count().groupBy(F.col(c).isNull(), "count").count())
        assert sizes(shared) == sizes(original)
        assert shared.join(original, c, "left_semi").isEmpty()
    assert spark_rows(share("b", "one")) == spark_rows(shared)
    assert share("c", "two").join(shared, "client_id", "left_semi").isEmpty()
