"""Daily totals of a stream of deliveries.  All transactions are made up for the test."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from sluice.plans import banking as B
from sluice.streaming import daily_totals as S

SCHEMA = ", ".join(f"{c} string" for c in B.TRANSACTION_FIELDS) + ", run_date date"


def _deliver(spark, path, day, *rows):
    """One file of (transaction, client, date, amount) for a delivery day."""
    full = [(t, client, "A1", date, amount, "EUR", "debit", "card", "completed", "1.00", "2024", dt.date(2026, 1, day)) for t, client, date, amount in rows]
    spark.createDataFrame(full, SCHEMA).coalesce(1).write.mode("append").partitionBy("run_date").parquet(path)


def test_a_small_delivery_writes_rows_for_its_own_keys_only(spark, tmp_path):
    src, state, checkpoint = (str(tmp_path / name) for name in ("src", "state", "checkpoint"))
    files = lambda: {(f, f.stat().st_mtime_ns) for f in (tmp_path / "state").rglob("*.parquet")}
    _deliver(spark, src, 1, *[(f"T{n}", "C1", "2024-01-05", "1.00") for n in range(500)])
    S.run_daily_totals(spark, src, state, checkpoint)
    before = files()
    _deliver(spark, src, 2, ("T7", "C1", "2024-01-05", "3.00"))
    S.run_daily_totals(spark, src, state, checkpoint)
    assert sum(pq.read_metadata(f).num_rows for f, _ in files() - before) < 20
    assert [tuple(r) for r in S.current_totals(spark, state).collect()] == [(dt.date(2024, 1, 5), 500, 502.0, 0)]


def test_totals_follow_replaced_rows_and_survive_a_replay(spark, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    deliveries = [
        (2, ("T1", "C1", "2024-01-05", "5.00"), ("T2", "C5", "2024-01-06", "1E300"), ("T3", "C1", "2024-01-06", "0.001"), (None, "C1", "2024-01-07", "2000")),
        # T9 is late; the day of the row without an identifier is left without rows.
        (3, ("T2", "C5", "2024-01-08", "7.00"), ("T9", "C1", "2023-01-01", "1.00"), (None, "C1", "2024-01-08", "3000")),
        # More of the same day: the smaller client wins for T2, the larger loses for the null identifier.
        (3, ("T2", "C4", "2024-01-08", "3.00"), ("T9", "C1", "2024-01-08", "1.00"), (None, "C2", "2024-01-05", "1.00")),
        # An older day that comes last replaces nothing.
        (1, ("T1", "C0", "2024-01-06", "9.00"), ("T4", "C1", "2024-01-05", "0.10")),
    ]
    day = lambda d: dt.date(2024, 1, d)
    want = [(day(5), 2, 5.1, 0), (day(6), 1, 0.001, 0), (day(8), 1, 3003.0, 1)]
    found = lambda: sorted(tuple(r) for r in S.current_totals(spark, state).collect())
    late = lambda: sorted((r.transaction_id, str(r.transaction_date)) for r in S.late_rows(spark, state).collect())
    for delivery in deliveries:
        _deliver(spark, src, *delivery)
        S.run_daily_totals(spark, src, state, str(tmp_path / "checkpoint"))
    assert found() == want
    assert late() == [("T9", "2023-01-01"), ("T9", "2024-01-08")]
    S.run_daily_totals(spark, src, state, str(tmp_path / "again"))
    assert found() == want
    assert late() == [("T9", "2023-01-01"), ("T9", "2024-01-08")]
