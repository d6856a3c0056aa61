"""The delivery report against its SQL and by hand, and suites with several keys."""

from __future__ import annotations

import datetime as dt

from sluice.operators import quality as Q
from sluice.plans import integrity as I
from tests.compare import assert_same


def test_report_equals_sql(spark, sf, duck):
    assert_same(I.delivery_integrity_report(spark, sf), duck, I.DELIVERY_INTEGRITY_REPORT_SQL)


def test_days_missing_from_one_dataset_and_late_clients(spark):
    d = [dt.date(2026, 1, k) for k in range(1, 5)]
    tx = [("T1", "C1", d[0]), ("T1", "C1", d[0]), (None, None, d[1]), (None, "C2", d[1]), (None, "c1", d[1]), ("T1", "C1", d[1])]
    cl = [("C1", d[1]), ("C2", d[2]), ("C2", d[2]), (None, d[3])]
    checks = I.delivery_checks(
        spark.createDataFrame(tx, "transaction_id string, client_id string, run_date date"),
        spark.createDataFrame(cl, "client_id string, run_date date"),
    )
    got = {(r.run_date.day, r.check_name): r.metric_value for r in checks.collect()}
    want = dict.fromkeys([(k, c) for k in range(1, 5) for c in I.CHECKS], 0.0)
    want |= {(1, I.CHECKS[0]): 1, (1, I.CHECKS[2]): 2, (2, I.CHECKS[0]): 1, (2, I.CHECKS[2]): 2, (3, I.CHECKS[1]): 1}
    assert got == want


def test_one_suite_takes_several_keys(spark):
    rows = spark.createDataFrame([(1, "a", 5), (1, "b", -1), (2, "b", 7), (None, "c", 0), (None, "c", None)], "k int, v string, n int")
    rules = [Q.not_empty(), Q.unique(["k"]), Q.unique(["v"]), Q.unique(["k", "n"]), Q.non_negative("n"), Q.not_null("k")]
    suite = Q.run_rules(rows, rules)
    assert {r.check_name: r.metric_value for r in suite.collect()} == {
        "dataset_not_empty": 5, "k_unique": 2, "v_unique": 2, "k_n_unique": 0, "n_positive": 1, "k_not_null": 2,
    }
    assert all(r.metric_value == 0 for r in Q.run_rules(rows.limit(0), rules).collect())
