"""Files that reach the CSV stream twice, or in parts.  All lines are made up for the test."""

from __future__ import annotations

from sluice.streaming import csv_ingest as S


def test_each_line_lands_once(spark, tmp_path):
    raw, landing, checkpoint = (str(tmp_path / name) for name in ("raw", "landing", "checkpoint"))
    head = ("a.csv", 1, '"transaction_id","client_id"', "transactions")
    rows = [("a.csv", n, f"T{n},C{n}", "transactions") for n in range(2, 6)]
    batches = [
        [head, *rows[:2]], [head, *rows[:2]],  # sent again
        rows[2:], [head, *rows], [head, *rows, *rows],  # the rest of the file, then all of it twice more
        [("b.csv", 1, "client_id,transaction_id", "transactions"), ("b.csv", 2, "C9,T9", "transactions")],
    ]
    for batch in batches:
        spark.createDataFrame(batch, S.RAW_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(raw)
        S.run_csv_ingest(spark, raw, landing, checkpoint)
    landed = S.read_landed_rows(spark, landing).select("transaction_id", "client_id").collect()
    assert sorted(map(tuple, landed)) == [("T2", "C2"), ("T3", "C3"), ("T4", "C4"), ("T5", "C5"), ("T9", "C9")]
    assert S.read_landed_quarantine(spark, landing).count() == 0
