"""Records over several lines, wherever a file is cut for reading, and odd headers.
All files are made up for the tests."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from sluice.plans.raw import land_csv_files
from sluice.sources import csv_records as R
from sluice.sources.csv_lines import classify_lines, land_by_header
from sluice.sources.csv_records import csv_records, physical_lines


@pytest.fixture
def cut_small(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_records_do_not_depend_on_where_files_are_cut(spark, tmp_path, cut_small):
    draw = random.Random(5)
    want = {}
    for name in ("a", "b"):
        rows = [[str(i), "".join(draw.choices(["x", "\n", '"', ",", "\r", "long text "], k=draw.randrange(12)))] for i in range(80)]
        rows[40][1] = "\n" * 400  # longer than several pieces
        text = io.StringIO()
        csv.writer(text, lineterminator="\n").writerows(rows)
        (tmp_path / f"{name}.csv").write_text(text.getvalue(), newline="")
        want |= {(name, int(i)): value or None for i, value in rows}
    lines = physical_lines(spark, str(tmp_path))
    assert lines.select("piece").distinct().count() > 10
    records = csv_records(lines)
    got = {}
    for r in records.collect():
        (row,) = csv.reader(io.StringIO(r.line, newline=""))
        got[r.file_path[-5], int(row[0])] = row[1] or None
    assert got == want
    assert records.where("line_number = 1").count() == 2


def test_records_go_on_over_blocks_of_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(R, "BLOCK_LINES", 3)
    texts = [f'{i},"{"x" * (i % 3)}{chr(10) * (i % 11)}"' for i in range(60)]
    (tmp_path / "a.csv").write_text("\n".join(texts) + "\n")
    records = csv_records(physical_lines(spark, str(tmp_path))).orderBy("line_number").collect()
    assert [r.line for r in records] == texts
    assert [r.line_number for r in records] == [1 + sum(t.count("\n") + 1 for t in texts[:i]) for i in range(60)]


def test_lines_of_one_file_are_parsed_by_many_tasks(spark):
    columns = "'f' AS file_path", "id + 1 AS line_number", "if(id = 0, 'a,b', '1,2') AS line", "'x' AS dataset"
    lines = spark.range(0, 4000, 1, 4).selectExpr(*columns)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parsed = classify_lines(lines).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r["count"] for r in parsed) == [999, 1000, 1000, 1000]


def test_files_land_by_day_and_name(spark, tmp_path):
    folder = tmp_path / "raw" / "run_date=2026-01-06"
    folder.mkdir(parents=True)
    text = '﻿"client_id","transaction_id"\r\nC1,"T\n1"\r\n,\r\n\nC2,T2,"more\n\nlines"\r\nC3,"say ""\n"" "\r\n'
    (folder / "f.csv").write_text(text, newline="")
    landed = land_csv_files(spark, str(tmp_path / "raw"), "transactions", str(tmp_path / "bronze"), str(tmp_path / "bad"))
    assert sorted((r.client_id, r.transaction_id, str(r.run_date)) for r in landed.collect()) == [
        ("C1", "T\n1", "2026-01-06"), ("C3", 'say "\n" ', "2026-01-06"),
    ]
    (bad,) = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert (bad.line_number, bad.field_count, bad.expected_count) == (6, 3, 2)


def test_quoted_headers_and_lines_of_commas(spark):
    lines = [("f", 1, '"a","b"', "x"), ("f", 2, '"1","2"', "x"), ("f", 3, "," * 200_000, "x"), ("f", 4, '"",' * 3000, "x"), ("f", 5, "3,4", "x")]
    df = spark.createDataFrame(lines, "file_path string, line_number long, line string, dataset string")
    rows, bad = land_by_header(df, ["b", "a"])
    assert sorted(map(tuple, rows.collect())) == [("2", "1"), ("4", "3")]
    assert bad.count() == 0
    assert classify_lines(df).where("outcome = 'skipped'").count() == 2
