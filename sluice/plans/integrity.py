"""Whether each delivery can be trusted: unique identifiers, no transaction whose client
nobody has delivered, and columns that look as they did before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.quality import rows_per_key
from sluice.plans.banking import CLIENT_FIELDS, TRANSACTION_FIELDS
from sluice.plans.gold import DEFAULT_RUN_AT, publish_report
from sluice.plans.silver import bronze_clients, bronze_transactions
from sluice.workspace import fresh_root

CHECKS = ("transaction_id_unique", "client_id_unique", "client_reference_valid")


def delivery_checks(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """``run_date, check_name, metric_value``: for every delivery day of either dataset,
    how many identifiers stand on several of its rows, and how many of its transactions
    name a client that no delivery up to that day holds.

    Each dataset is scanned and shuffled once.  Clients are reduced to the day they were
    first delivered, and transactions to a count per day and client, before the two meet.
    """
    counted = rows_per_key(transactions, [("run_date", "transaction_id"), ("run_date", "client_id")])
    delivered = clients.groupBy("run_date", "client_id").agg(F.count("*").alias("rows"))
    since = delivered.where("client_id IS NOT NULL").groupBy("client_id").agg(F.min("run_date").alias("since"))
    named = counted.where("key_set = 1 AND client_id IS NOT NULL").select("run_date", "client_id", "rows")
    unknown = F.col("since").isNull() | (F.col("since") > F.col("run_date"))
    metric = lambda rows, name, value: rows.select("run_date", F.lit(name).alias("check_name"), value.cast("long").alias("n"))
    found = (
        metric(counted.where("key_set = 0"), CHECKS[0], F.col("rows") > 1)
        .union(metric(delivered, CHECKS[1], F.col("rows") > 1))
        .union(metric(named.join(since, "client_id", "left"), CHECKS[2], F.when(unknown, F.col("rows")).otherwise(0)))
    )
    # A row per day and check, also where a dataset has nothing on that day.
    days = found.groupBy("run_date").agg(*[F.coalesce(F.sum(F.when(F.col("check_name") == c, F.col("n"))), F.lit(0)).alias(c) for c in CHECKS])
    return days.unpivot("run_date", list(CHECKS), "check_name", "n").select("run_date", "check_name", F.col("n").cast("double").alias("metric_value"))


def delivery_integrity_report(
    spark: SparkSession, source_dir: str, root: str | None = None, run_at: dt.datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Check every delivery day and publish the report as Parquet and CSV."""
    at = F.lit(run_at).cast("timestamp")
    report = delivery_checks(bronze_transactions(spark, source_dir), bronze_clients(spark, source_dir)).select(
        F.date_format(at, "yyyyMMdd_HHmmss").alias("run_id"), "run_date", "check_name",
        F.when(F.col("metric_value") == 0, "PASS").otherwise("FAIL").alias("status"), "metric_value",
        F.lit("0").alias("threshold"), at.alias("timestamp"),
    )
    return publish_report(report, f"{root or fresh_root(spark, 'integrity')}/quality/deliveries")


DELIVERY_INTEGRITY_REPORT_SQL = """
WITH days AS (SELECT run_date FROM bank_transactions UNION SELECT run_date FROM bank_clients),
found AS (
  SELECT run_date, 'transaction_id_unique' AS check_name,
    (SELECT count(*) FROM (SELECT 1 FROM bank_transactions t WHERE t.run_date = d.run_date
      GROUP BY transaction_id HAVING count(*) > 1) k) AS n FROM days d
  UNION ALL SELECT run_date, 'client_id_unique',
    (SELECT count(*) FROM (SELECT 1 FROM bank_clients c WHERE c.run_date = d.run_date
      GROUP BY client_id HAVING count(*) > 1) k) FROM days d
  UNION ALL SELECT run_date, 'client_reference_valid',
    (SELECT count(*) FROM bank_transactions t WHERE t.run_date = d.run_date AND client_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bank_clients c WHERE c.client_id = t.client_id AND c.run_date <= t.run_date)) FROM days d)
SELECT '20260106_000000' AS run_id, run_date, check_name, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
  CAST(n AS DOUBLE) AS metric_value, '0' AS threshold, TIMESTAMP '2026-01-06 00:00:00' AS timestamp FROM found
"""


def column_profiles(df: DataFrame, day: str = "run_date") -> DataFrame:
    """Per day and text column of ``df``: rows, nulls, blanks, different values, shortest
    and longest value, and the most frequent value (ties: the smallest in binary order).

    All columns are counted in one scan.  Equal values of a day are counted before the
    first shuffle, and only their counts meet per column, so neither a large day nor a
    value on most rows burdens one task.
    """
    columns = [c for c in df.columns if c != day]
    value, n = F.col("value"), F.col("n")
    counts = df.unpivot(day, columns, "column_name", "value").groupBy(day, "column_name", "value").agg(F.count("*").alias("n"))
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("less"), value.alias("value"))))
    found = counts.groupBy(day, "column_name").agg(
        F.sum("n").alias("rows"), rows(value.isNull()).alias("nulls"), rows(F.btrim(value, F.lit(" \t\n\r")) == "").alias("blanks"),
        F.count("value").alias("distinct_values"), F.min(F.length("value")).alias("min_length"), F.max(F.length("value")).alias("max_length"),
        top.alias("top"),
    )
    return found.select("*", F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_rows")).drop("top")


def profile_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile of every source column on each delivery day, for both datasets."""
    datasets = {"transactions": bronze_transactions(spark, source_dir), "clients": bronze_clients(spark, source_dir)}
    tx, cl = (column_profiles(rows).select(F.lit(name).alias("dataset"), "*") for name, rows in datasets.items())
    return tx.unionByName(cl)


def _profile_sql(dataset: str, table: str, columns: tuple[str, ...]) -> str:
    long = " UNION ALL ".join(f"SELECT run_date, '{c}' AS column_name, \"{c}\" AS v FROM {table}" for c in columns)
    return f"""
SELECT '{dataset}' AS dataset, run_date, column_name, CAST(sum(n) AS BIGINT) AS rows,
  CAST(COALESCE(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS nulls,
  CAST(COALESCE(sum(n) FILTER (regexp_full_match(v, '[ \\t\\n\\r]*')), 0) AS BIGINT) AS blanks,
  count(v) AS distinct_values, CAST(min(length(v)) AS INTEGER) AS min_length, CAST(max(length(v)) AS INTEGER) AS max_length,
  first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value, COALESCE(max(n) FILTER (v IS NOT NULL), 0) AS top_rows
FROM (SELECT run_date, column_name, v, count(*) AS n FROM ({long}) l GROUP BY ALL) c GROUP BY run_date, column_name"""


PROFILE_DELIVERIES_SQL = (
    _profile_sql("transactions", "bank_transactions", TRANSACTION_FIELDS)
    + "\nUNION ALL" + _profile_sql("clients", "bank_clients", CLIENT_FIELDS)
)
