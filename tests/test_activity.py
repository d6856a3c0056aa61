"""Account and client activity against reference SQL, and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.plans import activity
from sluice.plans import banking as B
from tests.compare import assert_same

CASES = [
    ("standardise_silver_transactions", activity.standardise_silver_transactions, activity.STANDARDISE_SILVER_TRANSACTIONS_SQL),
    ("monthly_account_statements", activity.monthly_account_statements, activity.MONTHLY_ACCOUNT_STATEMENTS_SQL),
    ("client_retention_by_cohort", activity.client_retention_by_cohort, activity.CLIENT_RETENTION_BY_COHORT_SQL),
    ("suspected_double_postings", activity.suspected_double_postings, activity.SUSPECTED_DOUBLE_POSTINGS_SQL),
    ("client_dimension_changes_by_day", activity.client_dimension_changes_by_day, activity.CLIENT_DIMENSION_CHANGES_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, job, sql):
    assert_same(job(spark, sf), duck, sql)


def _landed(spark, folder, rows):
    """Invented transactions, stored as a landed table; fields not given are null."""
    schema = ", ".join(f"{c} string" for c in B.TRANSACTION_FIELDS)
    full = [tuple(r.get(c) for c in B.TRANSACTION_FIELDS) for r in rows]
    path = str(folder)
    spark.createDataFrame(full, schema).withColumn("run_date", F.lit(dt.date(2026, 1, 2))).write.parquet(f"{path}/bank_transactions.parquet")
    return path


def test_statement_carries_the_balance_over_a_quiet_month(spark, tmp_path):
    row = lambda i, day, amount, kind, balance: {
        "transaction_id": i, "account_id": "A", "transaction_date": day, "amount": amount, "transaction_type": kind, "balance_after": balance}
    source = _landed(spark, tmp_path / "in", [
        row("1", "2025-01-05", "10", "\tCredit ", "110"), row("2", "2025-01-05", "4", "debit", "106"), row("3", "2025-03-01", "6", "fee", "100")])
    got = [tuple(r)[2:] for r in activity.monthly_account_statements(spark, source).orderBy("month").collect()]
    assert got == [(1, 2, None, 10.0, 4.0, 0.0, 106.0), (2, 0, 106.0, 0.0, 0.0, 0.0, 106.0), (3, 1, 106.0, 0.0, 0.0, 0.0, 100.0)]


def test_date_notations(spark, tmp_path):
    days = ["2025-2-3", "3/2/2025", " 03-02-2025T10:00", "2025/02/03 10:00", "2025-02/03", "31-2-2025", "\t2025-02-03\n"]
    source = _landed(spark, tmp_path / "in", [{"transaction_id": str(i), "transaction_date": d} for i, d in enumerate(days)])
    got = activity.standardise_silver_transactions(spark, source).orderBy("transaction_id").collect()
    day = dt.date(2025, 2, 3)
    assert [r.transaction_date for r in got] == [day, day, day, day, None, None, day]
