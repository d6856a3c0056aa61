"""The banking preset on small hand-written deliveries with known answers, and
its behaviour on empty input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators.aggregates import period_totals
from sluice.operators.quality import run_rules
from sluice.plans import banking as B
from sluice.plans.silver import publish_silver

TX_FIELDS = ", ".join(f"{c} string" for c in B.TRANSACTION_FIELDS) + ", run_date date"
CL_FIELDS = ", ".join(f"`{c}` string" for c in B.CLIENT_FIELDS) + ", run_date date"
D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)


def _tx(tid, cid, date, amount, balance, year, run):
    return (tid, cid, None, date, amount, None, None, None, None, balance, year, run)


def _cl(cid, loan, contact, created):
    return (cid, None, None, None, None, None, None, None, loan, contact, None, None, None, None, created, None, D1)


@pytest.fixture(scope="module")
def deliveries(spark):
    # Made-up deliveries: boundary amounts, weekend days, a superseded copy, an
    # orphan client, a bad amount, an impossible date, a wrong year and null keys.
    tx = spark.createDataFrame([
        _tx("T1", "C1", "2024-01-06", "1000.00", "0", "2024", D1),
        _tx("T2", "C2", "2024-01-07", "1000.01", "-0.01", "2024", D1),
        _tx("T3", "C3", "2024-01-08", "10", "5", "2024", D1),
        _tx("T3", "C3", "2024-01-08", "20", "5", "2024", D2),
        _tx("T4", "C9", "2024-12-30", "n/a", None, "2024", D1),
        _tx("T5", None, "2024-02-30", "-5", "1", "2024", D1),
        _tx("T6", "C1", "2021-01-01", "50", "1", "2020", D1),
        _tx(None, "C1", "2024-01-08", "1", "1", "2024", D1),
        _tx(None, "C1", "2024-01-08", "2", "1", "2024", D2),
    ], TX_FIELDS)
    cl = spark.createDataFrame([
        _cl("C1", "YES", "cellular", "2020-01-01"),
        _cl("C2", "no", None, "2024-01-08"),
        _cl("C3", " yes", "telephone", None),
    ], CL_FIELDS)
    return tx, cl


def test_enriched_rows(deliveries):
    tx, cl = deliveries
    e = B.enrich_transactions(B.silver_transactions(tx), B.silver_clients(cl))
    got = {r.transaction_id: (r.amount, r.contact, r.loan_flag, r.high_value_txn_flag, r.client_tenure_days,
                              r.weekend_flag, r.balance_flag) for r in e.collect()}
    assert got == {
        "T1": (1000.0, "cellular", 1, 0, 1466, 1, 0),
        "T2": (1000.01, "UNKNOWN", 0, 1, -1, 1, 1),
        "T3": (20.0, "telephone", -1, 0, -1, 0, 0),
        "T4": (0.0, "UNKNOWN", -1, 0, -1, 0, 0),
        "T5": (-5.0, "UNKNOWN", -1, 0, -1, 0, 0),
        "T6": (50.0, "cellular", 1, 0, 366, 0, 0),
        None: (2.0, "cellular", 1, 0, 1468, 0, 0),
    }
    assert e.columns == list(B.ENRICHED_COLUMNS)


def test_quality_metrics(deliveries):
    tx, cl = deliveries
    e = B.enrich_transactions(B.silver_transactions(tx), B.silver_clients(cl))
    report = {r.check_name: (r.metric_value, r.status) for r in run_rules(e, B.quality_rules()).collect()}
    assert [report[r.name][0] for r in B.quality_rules()] == [7, 1, 1, 1, 1, 1, 0, 0.1429]
    assert report["dataset_not_empty"][1] == "PASS" and report["transaction_id_unique"][1] == "PASS"
    assert report["high_value_ratio"][1] == "PASS" and report["amount_positive"][1] == "FAIL"


def test_weekly_totals(deliveries):
    tx, cl = deliveries
    e = B.enrich_transactions(B.silver_transactions(tx), B.silver_clients(cl))
    got = {(r.year, r.week): (r.nb_transactions, r.total_amount, r.high_value_count)
           for r in period_totals(e, "weekly", B.period_measures()).collect()}
    assert got == {(2020, 53): (1, 50.0, 0), (2024, 1): (3, 2000.01, 1), (2024, 2): (1, 22.0, 0),
                   (2024, None): (1, -5.0, 0)}


def test_typing_edge_cases(spark):
    raw = ["12", " 12.50 ", "-25.50", "1.5E3", "1,234.56", "12,50", "€40", "NaN", "", "n/a", None, "42.0"]
    df = spark.createDataFrame([(x,) for x in raw], "v string")
    from sluice.functions.parsing import parse_date, parse_integer, parse_number
    nums = [r[0] for r in df.select(parse_number("v")).collect()]
    assert nums == [12.0, 12.5, -25.5, 1500.0, None, None, None, None, None, None, None, 42.0]
    ints = [r[0] for r in df.select(parse_integer("v")).collect()]
    assert ints == [12, None, None, None, None, None, None, None, None, None, None, None]
    dates = ["2024-03-15", "2024/03/15", "15-03-2024", "2023-02-30", "2024-3-5", "2024-03-15 10:00",
             " 2024-03-15", "", "2024-03-15\n"]
    d = spark.createDataFrame([(x,) for x in dates], "v string")
    assert [r[0] for r in d.select(parse_date("v")).collect()] == [dt.date(2024, 3, 15)] + [None] * 8


def test_empty_input_reports_and_refuses(spark, tmp_path):
    empty = spark.createDataFrame([], TX_FIELDS)
    e = B.enrich_transactions(B.silver_transactions(empty), B.silver_clients(spark.createDataFrame([], CL_FIELDS)))
    report = {r.check_name: (r.metric_value, r.status) for r in run_rules(e, B.quality_rules()).collect()}
    assert report["dataset_not_empty"] == (0.0, "FAIL")
    assert all(report[n] == (0.0, "PASS") for n in ("transaction_id_not_null", "client_id_not_null",
                                                     "amount_positive", "transaction_date_not_null",
                                                     "year_consistency", "transaction_id_unique"))
    assert report["high_value_ratio"] == (None, "FAIL")
    target = str(tmp_path / "silver")
    with pytest.raises(ValueError):
        publish_silver(B.silver_transactions(empty), target, "silver transactions", empty)
    assert not (tmp_path / "silver").exists()


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_dedup_is_idempotent_and_partition_free(deliveries):
    tx, _ = deliveries
    once = B.silver_transactions(tx)
    twice = B.latest_transactions(once)
    shuffled = B.silver_transactions(tx.repartition(5, F.rand(3)))
    assert _rows(once) == _rows(twice) == _rows(shuffled)


def test_weekly_totals_by_iso_year(deliveries):
    tx, cl = deliveries
    e = B.enrich_transactions(B.silver_transactions(tx), B.silver_clients(cl))
    got = {(r.year, r.week): r.nb_transactions
           for r in period_totals(e, "weekly", B.period_measures(), iso_year_weeks=True).collect()}
    assert got == {(2020, 53): 1, (2024, 1): 2, (2025, 1): 1, (2024, 2): 1, (None, None): 1}


def test_exact_sum_is_exact_and_keeps_unfit_values(spark):
    from sluice.functions.parsing import exact_sum

    cents = spark.createDataFrame([(0.1,), (0.2,), (0.3,), (-0.6,)], "a double")
    assert cents.agg(exact_sum("a")).first()[0] == 0.0
    huge = spark.createDataFrame([("g", 1e40), ("g", 1.0), ("h", 2.5)], "k string, a double")
    got = {r.k: r.s for r in huge.groupBy("k").agg(exact_sum("a").alias("s")).collect()}
    assert got == {"g": 1e40 + 1.0, "h": 2.5}
