"""Raw CSV landing against reference SQL, plus parsing edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.functions.csvtext import csv_fields, unquote_field
from sluice.plans import raw as R
from sluice.plans.raw import land_delivery
from tests.compare import assert_same

CASES = [
    ("ingest_bronze_transactions", R.ingest_bronze_transactions, R.INGEST_BRONZE_TRANSACTIONS_SQL),
    ("ingest_bronze_clients", R.ingest_bronze_clients, R.INGEST_BRONZE_CLIENTS_SQL),
    ("csv_header_mismatch_files", R.csv_header_mismatch_files, R.CSV_HEADER_MISMATCH_FILES_SQL),
    ("csv_quarantine_lines", R.csv_quarantine_lines, R.CSV_QUARANTINE_LINES_SQL),
    ("csv_positional_scan", R.csv_positional_scan, R.CSV_POSITIONAL_SCAN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, job, sql):
    assert_same(job(spark, sf), duck, sql)


def test_field_splitting_edge_cases(spark):
    lines = ['a,"b,c",,"say ""hi""",', ",,", '""', "x", '"unterminated,y']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(F.transform(csv_fields("line"), unquote_field)).collect()]
    assert got == [
        ["a", "b,c", None, 'say "hi"', None],
        [None, None, None],
        [None],
        ["x"],
        ['"unterminated', "y"],
    ]


def test_rerun_replaces_only_its_day(spark, tmp_path):
    # A made-up delivery: a header with a byte-order mark and reordered columns,
    # a CR line end, a line with an extra field, a comma-only and a blank line.
    lines = spark.createDataFrame(
        [
            ("f.csv", 1, "\ufeffclient_id,transaction_id", "transactions"),
            ("f.csv", 2, "C1,T1\r", "transactions"),
            ("f.csv", 3, "C2,T2,extra", "transactions"),
            ("f.csv", 4, ",", "transactions"),
            ("f.csv", 5, "   ", "transactions"),
        ],
        "file_path string, line_number bigint, line string, dataset string",
    )
    import datetime as dt

    bronze, q = str(tmp_path / "bronze"), str(tmp_path / "q")
    d1, d2 = dt.date(2026, 1, 6), dt.date(2026, 1, 7)
    land_delivery(lines, "transactions", bronze, q, d1)
    land_delivery(lines, "transactions", bronze, q, d2)
    again = land_delivery(lines, "transactions", bronze, q, d1)
    rows = again.select("transaction_id", "client_id", "account_id").collect()
    assert [tuple(r) for r in rows] == [("T1", "C1", None)]
    all_days = spark.read.parquet(bronze)
    assert sorted(r[0] for r in all_days.select("run_date").collect()) == [d1, d2]
    quarantined = spark.read.parquet(f"{q}/run_date=2026-01-06").collect()
    assert [(r.line_number, r.field_count, r.expected_count) for r in quarantined] == [(3, 3, 2)]
