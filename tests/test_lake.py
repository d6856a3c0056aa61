"""A changed lake equals one built from the Bronze rows it is left with, also after a
stop at any step.  The deliveries are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from sluice.operators import journal
from sluice.plans import banking as B
from sluice.plans.lake import Lake
from tests.compare import spark_rows

D1, D2, D3 = (dt.date(2026, 1, k) for k in (1, 2, 3))


def _tx(key, client, date, amount, year, day):
    return (key, client, "A1", date, amount, "EUR", "debit", "card", "completed", "10.00", year, day)


def _client(key, contact, created, loan, day):
    return (key, "40", "clerk", "single", "primary", "no", "5", "no", loan, contact, "1", "2", "3", None, created, "2020", day)


TRANSACTIONS = [
    _tx("T1", "C1", "2024-01-05", "5.00", "2024", D1), _tx("T2", "C2", "2024-02-05", "2000", "2024", D1),
    _tx("T3", " C1 ", "2023-06-01", "7.00", "2023", D1), _tx(None, None, None, "1", None, D1), _tx("T2", "C2", "2024-02-05", "2000", "2024", D1),
    # The second day moves T1 to another year, corrects T2 and brings T4.
    _tx("T1", "C1", "2023-01-05", "5.00", "2023", D2), _tx("T2", "C1", "2024-02-06", "3.00", "2024", D2), _tx("T4", "C3", "2022-01-01", "9", "2022", D2),
    _tx("T5", "C2", "2024-02-05", "4", "2024", D3), _tx(None, "C2", "2024-02-05", "6", "2024", D3),
]
CLIENTS = [
    _client("C1", "cellular", "2020-01-01", "yes", D1), _client("C2", "telephone", "2021-01-01", "no", D1),
    _client("C2", "cellular", "2021-01-01", "no", D2), _client("C3", None, "2022-01-01", "yes", D2), _client("C2", "cellular", "2021-01-01", "no", D3),
]


def _frames(spark, keep=lambda row: True):
    schema = lambda fields: ", ".join(f"`{c}` string" for c in fields) + ", run_date date"
    return (
        spark.createDataFrame([r for r in TRANSACTIONS if keep(r)], schema(B.TRANSACTION_FIELDS)),
        spark.createDataFrame([r for r in CLIENTS if keep(r)], schema(B.CLIENT_FIELDS)),
    )


def _contents(lake):
    tables = lake.tables() | {"totals": lake.totals()} | {f"{k}_csv": lake.grain(k, exported=True) for k in ("daily", "weekly", "monthly")}
    return {name: spark_rows(table) for name, table in tables.items()}


def _files(lake, table):
    return {r[0] for r in lake.spark.read.parquet(f"{lake.root}/{table}").where("part IS NOT NULL").select(F.input_file_name()).distinct().collect()}


_folders = itertools.count()


@pytest.fixture
def built(spark, tmp_path):
    def build(keep=lambda row: True):
        lake = Lake(spark, str(tmp_path / f"lake{next(_folders)}"))
        lake.build(*_frames(spark, keep))
        return lake

    return build


def _land(lake):
    day = lambda row: row[-1] == D3
    return lake.land(D3, *_frames(lake.spark, day))


JOBS = {
    "land": (lambda row: row[-1] != D3, _land, lambda row: True),
    "withdraw": (lambda row: True, lambda lake: lake.withdraw(D2), lambda row: row[-1] != D2),
    "erase": (lambda row: True, lambda lake: lake.erase("C1"), lambda row: "C1" not in [(v or "").strip() for v in row[:2] if v is not row[-1]]),
}


@pytest.mark.parametrize("job", JOBS)
def test_a_change_stopped_anywhere_ends_as_a_full_build(built, monkeypatch, job):
    start, run, left = JOBS[job]
    want, lake = _contents(built(left)), built(start)
    whole, stops = journal._replace, 0
    while True:
        calls = itertools.count()

        def stop(spark, change):
            if next(calls) == stops:
                raise RuntimeError("stopped")
            whole(spark, change)

        with monkeypatch.context() as m:
            m.setattr(journal, "_replace", stop)
            try:
                run(lake)
                break
            except RuntimeError:
                stops += 3
    assert stops > 3
    assert _contents(lake) == want
    assert lake.journal.finish() is None
    if job != "erase":
        assert not run(lake)


def test_untouched_periods_keep_their_files(built):
    lake = built(lambda row: row[-1] != D3)
    before = _files(lake, "gold/aggregates/daily")
    assert _land(lake)
    kept = before & _files(lake, "gold/aggregates/daily")
    assert {f.split("part=")[1][:7] for f in kept} == {"2022-01", "2023-01", "2023-06"}


def test_an_erasure_reports_each_table(built):
    lake = built()
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in lake.erase("C1").collect()}
    assert counts["bronze_transactions"] == (10, 6)
    assert counts["silver_clients"] == (3, 2)
    assert counts["mart"] == counts["enriched"] == counts["silver_transactions"] == (6, 4)
    assert all(r.rows_before == r.rows_after for r in lake.erase("C1").collect())


@pytest.mark.parametrize("job, other", [("erase", "T5"), ("land", "T2")])
def test_unchanged_rows_are_not_joined_again(built, monkeypatch, job, other):
    start, run, _ = JOBS[job]
    lake, join, joined = built(start), B.enrich_transactions, []

    def record(transactions, clients):
        joined.append({r.transaction_id for r in transactions.select("transaction_id").collect()})
        return join(transactions, clients)

    monkeypatch.setattr(B, "enrich_transactions", record)
    run(lake)
    assert any(keys and other not in keys for keys in joined)


def test_the_last_day_stays(built):
    lake = built(lambda row: row[-1] == D1)
    before = _contents(lake)
    with pytest.raises(ValueError, match="without rows"):
        lake.withdraw(D1)
    assert not lake.withdraw(D3)
    assert _contents(lake) == before


def test_expired_rows_are_never_missed(built):
    lake, whole = built(), built()
    before = _contents(lake)
    assert lake.expire(1) and not lake.expire(1)
    left = [(r.transaction_id, r.run_date) for r in lake.bronze("transactions").collect()]
    assert sorted(left, key=str) == sorted([("T1", D2), ("T2", D2), ("T3", D1), ("T4", D2), (None, D1), ("T5", D3), (None, D3)], key=str)
    after = _contents(lake)
    assert {k: v for k, v in after.items() if k != "bronze_transactions"} == {k: v for k, v in before.items() if k != "bronze_transactions"}
    assert lake.withdraw(D3) and whole.withdraw(D3)
    assert spark_rows(lake.totals()) == spark_rows(whole.totals()) and spark_rows(lake.silver("transactions")) == spark_rows(whole.silver("transactions"))
    assert not built().expire(3)


def test_an_expiry_that_stops_is_finished(built, monkeypatch):
    lake, want = built(), built()
    want.expire(1)

    def stop(spark, change):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(journal, "_replace", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            lake.expire(1)
    assert not lake.expire(1)
    assert _contents(lake) == _contents(want)


def test_partitions_are_brought_together_once(spark, tmp_path):
    """Every table that takes staged rows can then copy them without a shuffle."""
    rows = spark.range(80).selectExpr("id", "id % 2 AS part").repartition(8)
    stored, emptied = journal.stage_partitions(rows, f"{tmp_path}/staged", "part", [0, 1, 2])
    assert stored.count() == 80 and emptied == ["part=2"]
    assert len(stored.inputFiles()) <= 2
