"""Merge laws on small made-up deliveries: idempotent, order-free, and a key
that moves to another year partition leaves no stale row behind."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators import merge
from sluice.operators.merge import upsert
from sluice.plans import banking as B
from sluice.plans.incremental import merge_transactions_day
from tests.compare import spark_rows

COLS = B.TRANSACTION_FIELDS


def _bronze(spark, rows):
    schema = ", ".join(f"{c} string" for c in COLS) + ", run_date date"
    return spark.createDataFrame(rows, schema)


def _row(tid, year, amount, day, date="2024-01-05"):
    return (tid, "C1", "A1", date, amount, "EUR", "debit", "card", "completed", "10.00", year, day)


D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)


def _days(spark):
    return [
        _bronze(spark, [_row("T1", "2023", "5.00", D1), _row("T2", "2024", "7.00", D1), _row(None, "2024", "1", D1)]),
        # T1 corrected into another year: its old partition becomes empty.
        _bronze(spark, [_row("T1", "2024", "6.00", D2), _row("T3", "2024", "n/a", D2)]),
        _bronze(spark, [_row("T2", "2024", "8.00", D3), _row(None, "2025", "2", D3)]),
    ]


def test_days_merged_in_order_equal_full_rebuild(spark, tmp_path):
    days = _days(spark)
    table = str(tmp_path / "silver")
    for i, d in enumerate(days):
        merge_transactions_day(spark, table, d, str(tmp_path / f"w{i}"))
    full = days[0].unionByName(days[1]).unionByName(days[2])
    want = B.silver_transactions(full)
    got = spark.read.parquet(table).select(*B.SILVER_TRANSACTION_COLUMNS)
    assert spark_rows(got) == spark_rows(want)
    assert got.where(F.col("year") == 2023).count() == 0


def test_merge_is_idempotent(spark, tmp_path):
    days = _days(spark)
    table = str(tmp_path / "silver")
    merge_transactions_day(spark, table, days[0], str(tmp_path / "a"))
    assert merge_transactions_day(spark, table, days[1], str(tmp_path / "b"))
    snapshot = spark_rows(spark.read.parquet(table))
    assert not merge_transactions_day(spark, table, days[1], str(tmp_path / "c"))
    assert spark_rows(spark.read.parquet(table)) == snapshot


def test_out_of_order_merge_converges(spark, tmp_path):
    days = _days(spark)
    table = str(tmp_path / "silver")
    for i, d in enumerate([days[2], days[0], days[1]]):
        merge_transactions_day(spark, table, d, str(tmp_path / f"w{i}"))
    full = days[0].unionByName(days[1]).unionByName(days[2])
    got = spark.read.parquet(table).select(*B.SILVER_TRANSACTION_COLUMNS)
    assert spark_rows(got) == spark_rows(B.silver_transactions(full))


def test_upsert_creates_missing_table(spark, tmp_path):
    df = spark.createDataFrame([("k", 1, 2020)], "k string, v int, p int")
    assert upsert(spark, str(tmp_path / "t"), df, ["k"], [F.col("v").desc()], "p", str(tmp_path / "w"))
    assert spark.read.parquet(str(tmp_path / "t")).count() == 1


def test_merge_stopped_while_swapping_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    rows = lambda *r: spark.createDataFrame(r, "k string, v int, p int")
    table, best = str(tmp_path / "t"), [F.col("v").desc()]
    upsert(spark, table, rows(("a", 1, 2020), ("b", 1, 2021), ("c", 1, 2022)), ["k"], best, "p", str(tmp_path / "w0"))

    def stop_half_way(path, after, partition_col, emptied):
        """The old partition is gone and the new one is not there yet."""
        after.drop("p").limit(0).write.mode("overwrite").parquet(f"{path}/p=2021")
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(merge, "_swap_in", stop_half_way)
        with pytest.raises(RuntimeError, match="stopped"):
            upsert(spark, table, rows(("a", 2, 2021)), ["k"], best, "p", str(tmp_path / "w1"))
    stored = lambda: sorted(tuple(r) for r in spark.read.parquet(table).select("k", "v", "p").collect())
    assert ("b", 1, 2021) not in stored()

    # Another delivery comes first; the stopped one is neither lost nor needed again.
    assert upsert(spark, table, rows(("c", 3, 2022)), ["k"], best, "p", str(tmp_path / "w2"))
    assert stored() == [("a", 2, 2021), ("b", 1, 2021), ("c", 3, 2022)]
    assert not upsert(spark, table, rows(("a", 2, 2021)), ["k"], best, "p", str(tmp_path / "w3"))


def test_merging_an_empty_delivery_changes_nothing(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, 2020)], "k string, v int, p int")
    for k, delivery in enumerate([rows, rows.limit(0)]):
        changed = upsert(spark, str(tmp_path / "t"), delivery, ["k"], [F.col("v").desc()], "p", str(tmp_path / f"w{k}"))
        assert changed == (k == 0)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 1


def test_merge_rewrites_only_partitions_it_changes(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "k string, v int, p int")
    table, best = tmp_path / "t", [F.col("v").desc()]
    files = lambda: {f: f.stat().st_mtime_ns for f in table.glob("p=*/*.parquet")}
    upsert(spark, str(table), rows(("a", 5, 2020), ("b", 1, 2021), (None, 1, 2022), ("d", 1, 2021)), ["k"], best, "p", str(tmp_path / "w0"))
    before = files()
    # The row for "a" is older than the stored one, so 2020 stays; the null key moves to 2023.
    assert upsert(spark, str(table), rows(("a", 2, 2020), ("b", 2, 2021), (None, 3, 2023)), ["k"], best, "p", str(tmp_path / "w1"))
    kept = {f.parent.name for f in before.keys() & files().keys() if before[f] == files()[f]}
    assert kept == {"p=2020"}
    stored = spark.read.parquet(str(table)).select("k", "v", "p")
    assert {tuple(r) for r in stored.collect()} == {("a", 5, 2020), ("b", 2, 2021), ("d", 1, 2021), (None, 3, 2023)}
