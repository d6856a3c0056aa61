"""Enriched table, quality report and Gold outputs, plus the views built on them.

The enriched table joins Silver transactions to Silver clients and derives five
features.  Gold publishes a 10-column mart and daily, weekly and monthly totals;
the three grains come from a single grouping-sets aggregate (one scan, one
shuffle) that is stored once and then exported per grain, so no grain is
recomputed for its copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.parsing import exact_sum, trimmed
from sluice.operators import quality as Q
from sluice.operators.aggregates import (
    LEVELS,
    all_period_totals,
    as_levelled,
    grain_rows,
    iso_week_totals,
    period_totals,
)
from sluice.operators.joins import join_dimension, prefix_collisions
from sluice.operators.quality import require_rows
from sluice.plans import banking as B
from sluice.plans.silver import (
    SILVER_CLIENTS_SQL,
    SILVER_TRANSACTIONS_SQL,
    TYPED_TRANSACTIONS_SQL,
    bronze_transactions,
    silver_clients,
    silver_transactions,
)
from sluice.sources.sinks import export_csv, export_parquet, export_tables, write_table
from sluice.workspace import fresh_root, stage_table

# The run time stamped on a quality report when the caller gives none.
DEFAULT_RUN_AT = dt.datetime(2026, 1, 6, 0, 0, 0, tzinfo=dt.timezone.utc)

# The enriched table, as DuckDB SQL over the landed tables.
ENRICHED_SQL = f"""
SELECT t.transaction_id, t.client_id, t.amount, t.transaction_date, t.year,
  COALESCE(c.contact, 'UNKNOWN') AS contact, c.created_at,
  COALESCE(c.loan_flag, -1) AS loan_flag,
  CASE WHEN t.amount > 1000 THEN 1 ELSE 0 END AS high_value_txn_flag,
  COALESCE(CAST(date_diff('day', c.created_at, t.transaction_date) AS INTEGER), -1) AS client_tenure_days,
  CASE WHEN dayofweek(t.transaction_date) IN (0, 6) THEN 1 ELSE 0 END AS weekend_flag,
  CASE WHEN t.balance_after < 0 THEN 1 ELSE 0 END AS balance_flag
FROM ({SILVER_TRANSACTIONS_SQL}) t LEFT JOIN ({SILVER_CLIENTS_SQL}) c ON t.client_id = c.client_id
"""

_MEASURES_SQL = """count(transaction_id) AS nb_transactions,
  CAST(SUM(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS total_amount,
  CAST(SUM(high_value_txn_flag) AS BIGINT) AS high_value_count"""

# The three Gold grains in one table, as DuckDB SQL.
PERIOD_TOTALS_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT 'daily' AS level, transaction_date, CAST(NULL AS INTEGER) AS year,
  CAST(NULL AS INTEGER) AS week, CAST(NULL AS INTEGER) AS month, {_MEASURES_SQL}
FROM e GROUP BY transaction_date
UNION ALL
SELECT 'weekly', CAST(NULL AS DATE), year, CAST(weekofyear(transaction_date) AS INTEGER),
  CAST(NULL AS INTEGER), {_MEASURES_SQL}
FROM e GROUP BY year, weekofyear(transaction_date)
UNION ALL
SELECT 'monthly', CAST(NULL AS DATE), year, CAST(NULL AS INTEGER),
  CAST(month(transaction_date) AS INTEGER), {_MEASURES_SQL}
FROM e GROUP BY year, month(transaction_date)
"""


def enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lazy enriched table computed from the landed snapshots."""
    return B.enrich_transactions(silver_transactions(spark, source_dir), silver_clients(spark, source_dir))


def flagged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lazy transactions with the features that need no client."""
    return B.flag_transactions(silver_transactions(spark, source_dir))


def publish_enriched(df: DataFrame, path: str, source: DataFrame | None = None) -> DataFrame:
    """Refuse an empty enriched table, then replace it partitioned by ``year``.

    The left join keeps every transaction, so the table is empty exactly when
    its transactions ``source`` is; the probe reads that instead of the join."""
    require_rows(source if source is not None else df, "enriched transactions")
    write_table(df, path, ["year"])
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*B.ENRICHED_COLUMNS)


def enrich_joined_transactions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build and store the enriched table (partitioned by ``year``)."""
    root = root or fresh_root(spark, "enriched")
    return publish_enriched(enriched(spark, source_dir), f"{root}/silver/joined",
                            bronze_transactions(spark, source_dir))


ENRICH_JOINED_TRANSACTIONS_SQL = ENRICHED_SQL


def transactions_with_client_profile(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish every Silver transaction with all attributes of its client.

    Client columns that the transactions have too get the prefix ``client_``.  Without a
    client, ``contact`` is UNKNOWN, ``loan_flag`` -1 and everything else null."""
    tx = silver_transactions(spark, source_dir)
    clients = prefix_collisions(silver_clients(spark, source_dir), tx, ["client_id"], "client_")
    wide = join_dimension(tx, clients, ["client_id"]).withColumns({
        "contact": F.coalesce("contact", F.lit("UNKNOWN")), "loan_flag": F.coalesce("loan_flag", F.lit(-1)),
    }).select(*tx.columns, *[c for c in clients.columns if c != "client_id"])
    require_rows(bronze_transactions(spark, source_dir), "transactions with client profile")
    path = f"{root or fresh_root(spark, 'gold')}/gold/transactions_with_client_profile"
    write_table(wide, path, ["year"])
    return spark.read.schema(wide.schema).parquet(path).select(*wide.columns)


TRANSACTIONS_WITH_CLIENT_PROFILE_SQL = f"""
SELECT t.*, c.* EXCLUDE (client_id, loan_flag, contact, campaign, pdays, previous, poutcome, created_at, run_date, year),
  COALESCE(c.loan_flag, -1) AS loan_flag, COALESCE(c.contact, 'UNKNOWN') AS contact,
  c.campaign, c.pdays, c.previous, c.poutcome, c.created_at, c.run_date AS client_run_date, c.year AS client_year
FROM ({SILVER_TRANSACTIONS_SQL}) t LEFT JOIN ({SILVER_CLIENTS_SQL}) c ON t.client_id = c.client_id
"""


def publish_mart(df_joined: DataFrame, path: str) -> DataFrame:
    mart = B.transactions_mart(df_joined)
    write_table(mart, path, ["year"])
    return df_joined.sparkSession.read.schema(mart.schema).parquet(path).select(*B.MART_COLUMNS)


def gold_transactions_mart(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the 10-column mart (partitioned by ``year``) and return it."""
    root = root or fresh_root(spark, "gold")
    return publish_mart(enriched(spark, source_dir), f"{root}/gold/transactions_mart")


GOLD_TRANSACTIONS_MART_SQL = f"""
SELECT transaction_id, client_id, transaction_date, year, amount, loan_flag,
  high_value_txn_flag, weekend_flag, balance_flag, client_tenure_days
FROM ({ENRICHED_SQL}) e
"""


def publish_period_totals(df_joined: DataFrame, gold_dir: str) -> DataFrame:
    """Compute the three grains once, store each as Parquet and as CSV.

    Layout: ``<gold>/aggregates/<level>`` (Parquet) and
    ``<gold>/aggregates_csv/<level>`` (CSV with header).  The combined result is
    written first and the grains are read from it, which cuts the lineage: the
    six exports scan a few kilobytes instead of re-running the aggregate.
    Returns the stored grains in the combined ``level`` shape.
    """
    spark = df_joined.sparkSession
    combined = f"{gold_dir}/aggregates/_combined"
    write_table(all_period_totals(df_joined, B.period_measures()), combined, ["level"])
    stored = spark.read.parquet(combined)
    parts = []
    for level in LEVELS:
        grain = grain_rows(stored, level)
        export_parquet(grain, f"{gold_dir}/aggregates/{level}")
        export_csv(grain, f"{gold_dir}/aggregates_csv/{level}")
        parts.append(as_levelled(spark.read.parquet(f"{gold_dir}/aggregates/{level}"), level))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_period_totals(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Daily, weekly and monthly totals of the enriched table, stored and exported."""
    root = root or fresh_root(spark, "gold")
    return publish_period_totals(flagged(spark, source_dir), f"{root}/gold")


GOLD_PERIOD_TOTALS_SQL = PERIOD_TOTALS_SQL


def gold_reexport_aggregates(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Copy each stored grain to ``<level>_parquet`` and ``<level>_csv`` export
    folders without recomputing it, and return the rows read from the copies."""
    root = root or fresh_root(spark, "gold")
    gold = f"{root}/gold"
    publish_period_totals(flagged(spark, source_dir), gold)
    return copied_totals(spark, gold)


def copied_totals(spark: SparkSession, gold: str) -> DataFrame:
    """Export the stored grains, check both copies of each against it, and return
    the rows of the Parquet copies.  A copy that differs raises an error."""
    paths = export_tables(spark, f"{gold}/aggregates", f"{gold}/exports", LEVELS)
    out = None
    for level in LEVELS:
        stored = spark.read.parquet(f"{gold}/aggregates/{level}")
        pq, csv = paths[level]
        copy = spark.read.parquet(pq)
        for other in (copy, spark.read.schema(stored.schema).option("header", True).csv(csv)):
            if not (stored.exceptAll(other).isEmpty() and other.exceptAll(stored).isEmpty()):
                raise RuntimeError(f"an export of {level} differs from the stored table")
        part = as_levelled(copy, level)
        out = part if out is None else out.unionByName(part)
    return out


GOLD_REEXPORT_AGGREGATES_SQL = PERIOD_TOTALS_SQL


# --- quality -----------------------------------------------------------------


def quality_report(df_joined: DataFrame, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """The eight checks on the enriched table, stamped with the run id and time."""
    return Q.stamp_report(Q.run_rules(df_joined, B.quality_rules()), run_at)


def publish_report(report: DataFrame, path: str) -> DataFrame:
    """Store the report as Parquet and CSV (the CSV as one file) and return it."""
    export_parquet(report, f"{path}/parquet")
    stored = report.sparkSession.read.parquet(f"{path}/parquet")
    export_csv(stored, f"{path}/csv")
    return stored


def quality_report_run(
    spark: SparkSession, source_dir: str, root: str | None = None, run_at: dt.datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Run the checks on the enriched table and publish the report."""
    root = root or fresh_root(spark, "quality")
    return publish_report(quality_report(flagged(spark, source_dir), run_at), f"{root}/quality/report")


def _rule_metrics_sql(source: str, high_value: str) -> str:
    return f"""
WITH e AS ({source}),
m AS (SELECT count(*) AS n, count_if(transaction_id IS NULL) AS q2, count_if(client_id IS NULL) AS q3,
        count_if(amount < 0) AS q4, count_if(transaction_date IS NULL) AS q5,
        count_if(year(transaction_date) <> year) AS q6, count_if({high_value}) AS hv FROM e),
d AS (SELECT count(*) AS q7 FROM (SELECT transaction_id FROM e GROUP BY transaction_id HAVING count(*) > 1) k),
r AS (SELECT n, q2, q3, q4, q5, q6, q7, CASE WHEN n > 0 THEN hv / n END AS ratio FROM m, d)
SELECT 'dataset_not_empty' AS check_name, CASE WHEN n > 0 THEN 'PASS' ELSE 'FAIL' END AS status,
  CAST(n AS DOUBLE) AS metric_value, '> 0' AS threshold, 0 AS ord FROM r
UNION ALL SELECT 'transaction_id_not_null', CASE WHEN q2 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(q2 AS DOUBLE), '0', 1 FROM r
UNION ALL SELECT 'client_id_not_null', CASE WHEN q3 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(q3 AS DOUBLE), '0', 2 FROM r
UNION ALL SELECT 'amount_positive', CASE WHEN q4 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(q4 AS DOUBLE), '0', 3 FROM r
UNION ALL SELECT 'transaction_date_not_null', CASE WHEN q5 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(q5 AS DOUBLE), '0', 4 FROM r
UNION ALL SELECT 'year_consistency', CASE WHEN q6 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(q6 AS DOUBLE), '0', 5 FROM r
UNION ALL SELECT 'transaction_id_unique', CASE WHEN q7 = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(q7 AS DOUBLE), '0', 6 FROM r
UNION ALL SELECT 'high_value_ratio', CASE WHEN ratio <= 0.20 THEN 'PASS' ELSE 'FAIL' END,
  round(ratio, 4), '<= 0.20', 7 FROM r
"""


QUALITY_CHECKS_SQL = _rule_metrics_sql(ENRICHED_SQL, "high_value_txn_flag = 1")

QUALITY_REPORT_RUN_SQL = f"""
SELECT '20260106_000000' AS run_id, check_name, status, metric_value, threshold,
  TIMESTAMP '2026-01-06 00:00:00' AS timestamp FROM ({QUALITY_CHECKS_SQL}) q
"""


def quality_checks_pre_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight checks on typed Bronze, before deduplication and the join, where
    null and repeated keys are still visible (high value: amount above 1000)."""
    typed = B.conform_transactions(bronze_transactions(spark, source_dir))
    rules = B.quality_rules(high_value=F.col("amount") > B.HIGH_VALUE_THRESHOLD)
    return Q.run_rules(typed, rules)


QUALITY_CHECKS_PRE_DEDUP_SQL = (
    "SELECT check_name, status, metric_value, threshold FROM ("
    + _rule_metrics_sql(TYPED_TRANSACTIONS_SQL, "amount > 1000")
    + ") q"
)


def rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each enriched row once per row rule it breaks, with the rule's name."""
    return Q.violations(
        enriched(spark, source_dir),
        B.quality_rules(),
        ["transaction_id", "client_id", "amount", "transaction_date", "year"],
    )


RULE_VIOLATIONS_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT 'transaction_id_not_null' AS check_name, transaction_id, client_id, amount, transaction_date, year
  FROM e WHERE transaction_id IS NULL
UNION ALL SELECT 'client_id_not_null', transaction_id, client_id, amount, transaction_date, year
  FROM e WHERE client_id IS NULL
UNION ALL SELECT 'amount_positive', transaction_id, client_id, amount, transaction_date, year
  FROM e WHERE amount < 0
UNION ALL SELECT 'transaction_date_not_null', transaction_id, client_id, amount, transaction_date, year
  FROM e WHERE transaction_date IS NULL
UNION ALL SELECT 'year_consistency', transaction_id, client_id, amount, transaction_date, year
  FROM e WHERE year(transaction_date) <> year
"""


def publish_gold_if_clean(
    df_joined: DataFrame, root: str, run_at: dt.datetime = DEFAULT_RUN_AT
) -> tuple[DataFrame, bool]:
    """Write the quality report; publish the mart and totals only if every check
    passed.  On a failure the Gold folders are not touched at all, so whatever an
    earlier run published stays exactly as it was.  Returns (report, published)."""
    report = publish_report(quality_report(df_joined, run_at), f"{root}/quality/report")
    published = Q.all_passed(report)
    if published:
        publish_mart(df_joined, f"{root}/gold/transactions_mart")
        publish_period_totals(df_joined, f"{root}/gold")
    return report, published


def gate_gold_on_quality(
    spark: SparkSession, source_dir: str, root: str | None = None, run_at: dt.datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """The quality verdict per check and whether Gold was published."""
    root = root or fresh_root(spark, "gate")
    stored = publish_enriched(enriched(spark, source_dir), f"{root}/silver/joined",
                              bronze_transactions(spark, source_dir))
    report, published = publish_gold_if_clean(stored, root, run_at)
    return report.select("check_name", "status", "metric_value", F.lit(published).alias("gold_published"))


GATE_GOLD_ON_QUALITY_SQL = f"""
SELECT check_name, status, metric_value, bool_and(status = 'PASS') OVER () AS gold_published
FROM ({QUALITY_CHECKS_SQL}) q
"""


def partitioned_write_year_month(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the enriched table partitioned by year then month of the date, and
    read it back; null keys go to Spark's default null partition."""
    root = root or fresh_root(spark, "layout")
    path = f"{root}/silver/joined_by_month"
    df = enriched(spark, source_dir).withColumn("month", F.month("transaction_date").cast("int"))
    write_table(df, path, ["year", "month"])
    back = spark.read.parquet(path).withColumns(
        {"year": F.col("year").cast("int"), "month": F.col("month").cast("int")}
    )
    return back.select(*B.ENRICHED_COLUMNS, "month")


PARTITIONED_WRITE_YEAR_MONTH_SQL = f"SELECT *, CAST(month(transaction_date) AS INTEGER) AS month FROM ({ENRICHED_SQL}) e"


def weekly_totals_iso_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly totals keyed by ISO week-year, so a week spanning New Year is whole."""
    return iso_week_totals(flagged(spark, source_dir), B.period_measures())


WEEKLY_TOTALS_ISO_YEAR_SQL = f"""
SELECT CAST(isoyear(transaction_date) AS INTEGER) AS iso_year,
  CAST(weekofyear(transaction_date) AS INTEGER) AS week, {_MEASURES_SQL}
FROM ({ENRICHED_SQL}) e GROUP BY 1, 2
"""


def currency_totals_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals per standardised currency code (trimmed, upper-cased)."""
    tx = silver_transactions(spark, source_dir)
    return tx.groupBy(
        F.year("transaction_date").cast("int").alias("year"),
        F.month("transaction_date").cast("int").alias("month"),
        F.upper(trimmed("currency")).alias("currency_code"),
    ).agg(F.count("transaction_id").alias("nb_transactions"), exact_sum("amount").alias("total_amount"))


CURRENCY_TOTALS_BY_MONTH_SQL = f"""
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
  upper(trim(currency, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS currency_code, count(transaction_id) AS nb_transactions,
  CAST(SUM(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS total_amount
FROM ({SILVER_TRANSACTIONS_SQL}) s GROUP BY 1, 2, 3
"""


def high_value_ratio_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The high-value ratio rule judged per month (stored year, calendar month)."""
    e = flagged(spark, source_dir)
    agg = e.groupBy(
        F.col("year"), F.month("transaction_date").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("high_value_txn_flag").cast("bigint").alias("high_value_rows"),
    )
    ratio = F.col("high_value_rows") / F.col("rows")
    return agg.select(
        "year", "month", "rows", "high_value_rows",
        F.round(ratio, 4).alias("ratio"),
        F.when(ratio <= B.HIGH_VALUE_RATIO_LIMIT, "PASS").otherwise("FAIL").alias("status"),
    )


HIGH_VALUE_RATIO_BY_MONTH_SQL = f"""
SELECT year, CAST(month(transaction_date) AS INTEGER) AS month, count(*) AS rows,
  CAST(SUM(high_value_txn_flag) AS BIGINT) AS high_value_rows,
  round(SUM(high_value_txn_flag) / count(*), 4) AS ratio,
  CASE WHEN SUM(high_value_txn_flag) / count(*) <= 0.20 THEN 'PASS' ELSE 'FAIL' END AS status
FROM ({ENRICHED_SQL}) e GROUP BY 1, 2
"""


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Each month's total beside the previous calendar month's (null when that
    month has no row) and the growth in percent.  The months table is tiny, so the
    self-join on the month index is cheap; a gap gives a null, unlike ``lag``."""
    m = monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull()).select(
        "year", "month", "total_amount", (F.col("year") * 12 + F.col("month") - 1).alias("idx")
    )
    prev = m.select((F.col("idx") + 1).alias("idx"), F.col("total_amount").alias("prev_total"))
    j = m.join(prev, "idx", "left")
    growth = F.when(F.col("prev_total") != 0,
                    (F.col("total_amount") - F.col("prev_total")) / F.col("prev_total") * 100)
    return j.select("year", "month", "total_amount", "prev_total", growth.alias("growth_pct"))


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals against the previous calendar month."""
    monthly = period_totals(flagged(spark, source_dir), "monthly", B.period_measures())
    return month_over_month(stage_table(monthly, "monthly-totals"))


MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH m AS (SELECT year, month, total_amount FROM ({PERIOD_TOTALS_SQL}) p
           WHERE level = 'monthly' AND year IS NOT NULL AND month IS NOT NULL)
SELECT m.year, m.month, m.total_amount, p.total_amount AS prev_total,
  CASE WHEN p.total_amount <> 0 THEN (m.total_amount - p.total_amount) / p.total_amount * 100 END AS growth_pct
FROM m LEFT JOIN m p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
"""

