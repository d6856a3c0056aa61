"""Landing raw CSV deliveries into Bronze, with header checks and quarantine.

Input is ``raw_csv_lines``: the files of one delivery, one row per physical
line.  Rows are landed as untrimmed strings matched to columns by header name;
lines whose field count differs from their header's are quarantined with their
text.  Each landing replaces only its own ``run_date`` partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans import banking as B
from sluice.plans.catalog import source_table
from sluice.sources.csv_lines import (
    classify_lines,
    count_mismatches,
    header_mismatches,
    landed_rows,
    positional_rows,
    quarantined_lines,
)
from sluice.sources.csv_records import csv_records, physical_lines
from sluice.sources.sinks import export_parquet, write_snapshot, write_table
from sluice.workspace import fresh_root, stage_table

# The run day of the raw delivery when the caller names none.
DEFAULT_DELIVERY_DAY = dt.date(2026, 1, 6)
EXPECTED_HEADERS = {"transactions": B.TRANSACTION_FIELDS, "clients": B.CLIENT_FIELDS}
POSITIONAL_WIDTH = len(B.TRANSACTION_FIELDS)


def raw_lines(spark: SparkSession, source_dir: str, dataset: str | None = None) -> DataFrame:
    lines = source_table(spark, source_dir, "raw_csv_lines")
    return lines if dataset is None else lines.where(F.col("dataset") == dataset)


def land_delivery(
    lines: DataFrame, dataset: str, bronze_path: str, quarantine_path: str, run_date: dt.date
) -> DataFrame:
    """Land one dataset of a delivery as the ``run_date`` snapshot of
    ``bronze_path`` and write its quarantined lines; returns the landed rows.

    The lines are parsed and classified once and kept (memory, then disk) for
    the two writes; a lost executor's share is re-parsed from the raw lines."""
    spark = lines.sparkSession
    cols = EXPECTED_HEADERS[dataset]
    classified = classify_lines(lines.where(F.col("dataset") == dataset)).persist()
    try:
        export_parquet(quarantined_lines(classified), f"{quarantine_path}/run_date={run_date.isoformat()}")
        write_snapshot(landed_rows(classified, cols), bronze_path, run_date)
    finally:
        classified.unpersist()
    day = spark.read.parquet(f"{bronze_path}/run_date={run_date.isoformat()}")
    return day.select(*cols, F.lit(run_date).alias("run_date"))


def land_csv_files(spark: SparkSession, path: str, dataset: str, bronze_path: str, quarantine_path: str) -> DataFrame:
    """Land CSV files in ``run_date=<day>`` folders under ``path``, whose quoted fields may
    hold line breaks, as Bronze snapshots of their days; returns the landed rows.

    Records with another number of fields than their file's header are quarantined with
    the file and the number of their first line.  The records are stored once, as text,
    for the headers and both outputs; parsed fields would take several times the room."""
    fields = EXPECTED_HEADERS[dataset]
    records = csv_records(physical_lines(spark, path)).withColumns({"dataset": F.lit(dataset), "run_date": F.col("run_date").cast("date")})
    classified = classify_lines(stage_table(records, "records"))
    export_parquet(quarantined_lines(classified), quarantine_path)
    write_table(landed_rows(classified, fields, ["run_date"]), bronze_path, ["run_date"])
    schema = ", ".join(f"`{c}` string" for c in fields) + ", run_date date"
    return spark.read.schema(schema).parquet(bronze_path).select(*fields, "run_date")


def ingest_bronze_transactions(
    spark: SparkSession, source_dir: str, root: str | None = None, run_date: dt.date = DEFAULT_DELIVERY_DAY
) -> DataFrame:
    """Land the raw transaction files as the Bronze snapshot of ``run_date``."""
    root = root or fresh_root(spark, "bronze")
    return land_delivery(raw_lines(spark, source_dir), "transactions",
                         f"{root}/bronze/transactions", f"{root}/bronze/_quarantine/transactions", run_date)


def ingest_bronze_clients(
    spark: SparkSession, source_dir: str, root: str | None = None, run_date: dt.date = DEFAULT_DELIVERY_DAY
) -> DataFrame:
    """Land the raw client files as the Bronze client snapshot of ``run_date``."""
    root = root or fresh_root(spark, "bronze")
    return land_delivery(raw_lines(spark, source_dir), "clients",
                         f"{root}/bronze/clients", f"{root}/bronze/_quarantine/clients", run_date)


def csv_header_mismatch_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw files whose header does not name the expected columns in order."""
    return header_mismatches(raw_lines(spark, source_dir), EXPECTED_HEADERS)


def csv_quarantine_lines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Data lines whose field count differs from their file's header; the lines
    are written with their text, and returned without it."""
    root = root or fresh_root(spark, "quarantine")
    bad = count_mismatches(raw_lines(spark, source_dir))
    export_parquet(bad, f"{root}/quarantine/lines")
    return spark.read.parquet(f"{root}/quarantine/lines").drop("line")


def csv_positional_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction lines read by position; header lines become ordinary rows."""
    return positional_rows(raw_lines(spark, source_dir, "transactions"), POSITIONAL_WIDTH)


# --- reference SQL -----------------------------------------------------------

# Cleaned text of every line: header BOM and trailing carriage return removed.
_LINES_SQL = """
SELECT file_path, line_number, dataset, line,
  regexp_replace(CASE WHEN line_number = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                 '\\r$', '') AS text
FROM raw_csv_lines
"""
_FIELDS = "regexp_extract_all(',' || text, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"
_UNQUOTE = ("list_transform({f}, lambda v: NULLIF(CASE WHEN length(v) >= 2 AND starts_with(v, '\"') "
            "AND ends_with(v, '\"') THEN replace(substr(v, 2, length(v) - 2), '\"\"', '\"') ELSE v END, ''))")

_HEADERS_SQL = f"""
SELECT file_path, dataset, text AS header, string_split(text, ',') AS names
FROM ({_LINES_SQL}) l WHERE line_number = 1
"""

_PARSED_SQL = f"""
SELECT b.file_path, b.line_number, b.dataset, b.line, len(b.fields) AS field_count,
  len(h.names) AS expected_count, h.names, {_UNQUOTE.format(f='b.fields')} AS vals
FROM (SELECT *, {_FIELDS} AS fields FROM ({_LINES_SQL}) l
      WHERE line_number > 1 AND trim(text) <> '') b
LEFT JOIN ({_HEADERS_SQL}) h ON b.file_path = h.file_path
"""


def _ingest_sql(dataset: str, cols) -> str:
    picks = ",\n  ".join(f"vals[list_position(names, '{c}')] AS \"{c}\"" for c in cols)
    return f"""
SELECT {picks},
  DATE '2026-01-06' AS run_date
FROM ({_PARSED_SQL}) p
WHERE dataset = '{dataset}' AND field_count = expected_count
  AND len(list_filter(vals, lambda v: v IS NOT NULL)) > 0
"""


INGEST_BRONZE_TRANSACTIONS_SQL = _ingest_sql("transactions", B.TRANSACTION_FIELDS)
INGEST_BRONZE_CLIENTS_SQL = _ingest_sql("clients", B.CLIENT_FIELDS)

CSV_QUARANTINE_LINES_SQL = f"""
SELECT file_path, line_number, dataset, CAST(field_count AS INTEGER) AS field_count,
  CAST(expected_count AS INTEGER) AS expected_count
FROM ({_PARSED_SQL}) p WHERE field_count <> COALESCE(expected_count, -1)
"""

_EXPECTED_SQL = " ".join(
    f"WHEN '{ds}' THEN [{', '.join(repr(c) for c in cols)}]" for ds, cols in EXPECTED_HEADERS.items()
)

CSV_HEADER_MISMATCH_FILES_SQL = f"""
SELECT file_path, dataset, header, COALESCE(list_sort(names) = list_sort(expected), false) AS same_names
FROM (SELECT *, CASE dataset {_EXPECTED_SQL} END AS expected FROM ({_HEADERS_SQL}) h) x
WHERE expected IS NULL OR names <> expected
"""

CSV_POSITIONAL_SCAN_SQL = f"""
SELECT {", ".join(f"vals[{i + 1}] AS _c{i}" for i in range(POSITIONAL_WIDTH))}
FROM (SELECT {_UNQUOTE.format(f=_FIELDS)} AS vals FROM (
  SELECT regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, '\\r$', '') AS text
  FROM raw_csv_lines WHERE dataset = 'transactions') l WHERE trim(text) <> '') v
"""


def landing_summary_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw file: data lines, lines landed, lines quarantined for a wrong
    field count, and lines skipped as blank or all-empty."""
    lines = raw_lines(spark, source_dir)
    per_file = classify_lines(lines).groupBy("file_path").agg(
        F.count_if(F.col("outcome") == "landed").alias("landed_lines"),
        F.count_if(F.col("outcome") == "quarantined").alias("quarantined_lines"),
    )
    totals = lines.where(F.col("line_number") > 1).groupBy("file_path", "dataset").agg(
        F.count(F.lit(1)).alias("data_lines")
    )
    j = totals.join(per_file, "file_path", "left").na.fill(0, ["landed_lines", "quarantined_lines"])
    return j.select(
        "file_path", "dataset", "data_lines", "landed_lines", "quarantined_lines",
        (F.col("data_lines") - F.col("landed_lines") - F.col("quarantined_lines")).alias("skipped_lines"),
    )


LANDING_SUMMARY_BY_FILE_SQL = f"""
WITH p AS ({_PARSED_SQL}),
f AS (SELECT file_path,
        count_if(len(list_filter(vals, lambda v: v IS NOT NULL)) > 0 AND field_count = COALESCE(expected_count, -1)) AS landed_lines,
        count_if(len(list_filter(vals, lambda v: v IS NOT NULL)) > 0 AND field_count <> COALESCE(expected_count, -1)) AS quarantined_lines
      FROM p GROUP BY 1),
t AS (SELECT file_path, dataset, count(*) AS data_lines FROM raw_csv_lines WHERE line_number > 1 GROUP BY 1, 2)
SELECT t.file_path, t.dataset, t.data_lines, COALESCE(f.landed_lines, 0) AS landed_lines,
  COALESCE(f.quarantined_lines, 0) AS quarantined_lines,
  t.data_lines - COALESCE(f.landed_lines, 0) - COALESCE(f.quarantined_lines, 0) AS skipped_lines
FROM t LEFT JOIN f ON t.file_path = f.file_path
"""
