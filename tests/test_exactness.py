"""Hand-checked rows for money sums, CSV fields and stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.functions.csvtext import csv_fields
from sluice.functions.parsing import exact_sum
from sluice.operators.merge import upsert
from sluice.operators.windows import running_total
from sluice.plans.gold import gold_reexport_aggregates
from sluice.workspace import fresh_root


def test_sums_leave_no_value_out(spark):
    rows = [("a", 0.004)] * 5 + [("b", 1e40), ("b", 0.1), ("c", 0.1), ("c", 0.2), ("d", None)]
    sums = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_sum("v").alias("s"))
    assert {r.k: r.s for r in sums.collect()} == {"a": 0.02, "b": 1e40, "c": 0.3, "d": None}


def test_running_total_keeps_huge_amounts(spark):
    rows = [("a", 1, 1, 0.1), ("a", 1, 2, 0.2), ("a", 2, 1, 1e40)]
    out = running_total(spark.createDataFrame(rows, "g string, d int, t int, v double"), "g", "d", "t", "v", "sum")
    assert [r["sum"] for r in out.orderBy("d", "t").collect()] == [0.1, 0.3, 1e40]


def test_csv_fields_with_quotes_inside_and_long_fields(spark):
    long = "x" * 200_000
    lines = {
        'ab"c,d"e,f': ['ab"c,d"e', "f"], '"abc"x,y': ['"abc"x', "y"], f'"{long}",1': [f'"{long}"', "1"],
        ",": ["", ""], '"a ""b"", c",d': ['"a ""b"", c"', "d"], 'open "quote,b': ['open "quote', "b"],
    }
    found = spark.createDataFrame([(x,) for x in lines], "line string").select("line", csv_fields("line").alias("f")).collect()
    assert {r.line: r.f for r in found} == lines


def test_reexported_totals_have_one_row_for_each_period(spark, sf):
    rows = gold_reexport_aggregates(spark, sf)
    key = ["level", "transaction_date", "year", "week", "month"]
    assert rows.count() == rows.select(key).distinct().count() > 0


def test_merge_after_an_interrupted_first_write_and_on_an_empty_day(spark):
    root = fresh_root(spark, "merge-test")
    day = spark.createDataFrame([("a", 1, 2024)], "k string, v int, year int")
    table = f"{root}/table"
    day.limit(0).write.partitionBy("year").parquet(table)  # what a first write that was cut off leaves
    order = [F.col("v").desc()]
    assert upsert(spark, table, day, ["k"], order, "year", f"{root}/1")
    assert not upsert(spark, table, day.limit(0), ["k"], order, "year", f"{root}/2")
    assert [tuple(r) for r in spark.read.parquet(table).select("k", "v", "year").collect()] == [("a", 1, 2024)]
