"""History jobs against their reference SQL, plus merge laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators.history import versions_on
from sluice.plans import history as H
from tests.compare import assert_same

CASES = [
    ("client_snapshot_diff", H.client_snapshot_diff, H.CLIENT_SNAPSHOT_DIFF_SQL),
    ("client_history_validity", H.client_history_validity, H.CLIENT_HISTORY_VALIDITY_SQL),
    ("transaction_corrections", H.transaction_corrections, H.TRANSACTION_CORRECTIONS_SQL),
    ("late_arrivals_by_snapshot", H.late_arrivals_by_snapshot, H.LATE_ARRIVALS_BY_SNAPSHOT_SQL),
    ("client_changes_join_mart", H.client_changes_join_mart, H.CLIENT_CHANGES_JOIN_MART_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, job, sql):
    assert_same(job(spark, sf), duck, sql)


def test_versions_are_carried_forward(spark):
    day = lambda n: dt.date(2026, 1, n)
    versions = spark.createDataFrame([("a", day(2), 1), ("a", day(5), None), ("b", day(1), 7)], "k string, valid_from date, v int")
    days = spark.createDataFrame([("a", day(n)) for n in (1, 2, 4, 5, 9)] + [("c", day(3))], "k string, day date")
    found = versions_on(days, versions, "k", "day", ["v"])
    assert {tuple(r) for r in found.collect()} == {
        ("a", day(1), None, None), ("a", day(2), day(2), 1), ("a", day(4), day(2), 1),
        ("a", day(5), day(5), None), ("a", day(9), day(5), None), ("c", day(3), None, None),
    }


def test_one_current_version_per_client(spark, sf):
    v = H.client_history_validity(spark, sf)
    per = v.groupBy("client_id").agg(F.count_if("is_current").alias("n"))
    assert per.where("n != 1").count() == 0
