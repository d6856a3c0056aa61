"""Account and client activity over time: statements, retention, double postings,
changes of client data, and Silver with standardised categories and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.parsing import exact_sum, trimmed
from sluice.operators.cleaning import deduplicate
from sluice.operators.quality import require_rows
from sluice.plans import banking as B
from sluice.plans.history import client_rows_per_day
from sluice.plans.silver import SILVER_TRANSACTIONS_SQL, TYPED_CLIENTS_SQL, TYPED_TRANSACTIONS_SQL, bronze_transactions, silver_transactions
from sluice.sources.sinks import write_table
from sluice.workspace import fresh_root, stage_table

_TRIMMED_SQL = "trim({}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def monthly_account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and month: opening balance, credits, debits, transfers and closing balance.

    Months are summed before the per-account window, which so holds one row per
    active month; quiet months between them are added with the balance carried on.
    """
    kind = F.lower(trimmed("transaction_type"))
    total = lambda name: F.coalesce(exact_sum(F.when(kind == name, F.col("amount"))), F.lit(0.0))
    active = (
        silver_transactions(spark, source_dir).where("account_id is not null and transaction_date is not null")
        .groupBy("account_id", F.trunc("transaction_date", "month").alias("first_day")).agg(
            F.count(F.lit(1)).alias("txns"), total("credit").alias("credits"), total("debit").alias("debits"),
            total("transfer").alias("transfers"),
            F.max_by("balance_after", F.struct("transaction_date", "transaction_id")).alias("closing_balance"),
        )
    )
    by_month = Window.partitionBy("account_id").orderBy("first_day")
    until = F.coalesce(F.add_months(F.lead("first_day").over(by_month), -1), F.col("first_day"))
    spread = active.withColumns({"before": F.lag("closing_balance").over(by_month), "until": until}).withColumn(
        "day", F.explode(F.sequence("first_day", "until", F.expr("interval 1 month")))
    )
    quiet = F.col("day") > F.col("first_day")
    return spread.select(
        "account_id", F.year("day").cast("int").alias("year"), F.month("day").cast("int").alias("month"),
        F.when(quiet, F.lit(0)).otherwise(F.col("txns")).cast("bigint").alias("txns"),
        F.when(quiet, F.col("closing_balance")).otherwise(F.col("before")).alias("opening_balance"),
        *(F.when(quiet, F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in ("credits", "debits", "transfers")),
        "closing_balance",
    )


MONTHLY_ACCOUNT_STATEMENTS_SQL = f"""
WITH s AS (SELECT *, date_trunc('month', transaction_date)::DATE AS m, lower({_TRIMMED_SQL.format('transaction_type')}) AS kind
           FROM ({SILVER_TRANSACTIONS_SQL}) x WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL),
months AS (SELECT account_id, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM s GROUP BY account_id),
last_row AS (SELECT account_id, m, balance_after FROM s QUALIFY row_number() OVER (
  PARTITION BY account_id, m ORDER BY transaction_date DESC, transaction_id DESC NULLS LAST) = 1),
filled AS (SELECT a.account_id, a.m, last_value(l.balance_after IGNORE NULLS) OVER (PARTITION BY a.account_id ORDER BY a.m) AS closing
           FROM months a LEFT JOIN last_row l USING (account_id, m)),
sums AS (SELECT account_id, m, count(*) AS txns,
  SUM(CAST(amount AS DECIMAL(38,2))) FILTER (kind = 'credit') AS c, SUM(CAST(amount AS DECIMAL(38,2))) FILTER (kind = 'debit') AS d,
  SUM(CAST(amount AS DECIMAL(38,2))) FILTER (kind = 'transfer') AS t FROM s GROUP BY account_id, m)
SELECT f.account_id, CAST(year(f.m) AS INTEGER) AS year, CAST(month(f.m) AS INTEGER) AS month, COALESCE(txns, 0) AS txns,
  lag(closing) OVER (PARTITION BY f.account_id ORDER BY f.m) AS opening_balance, COALESCE(CAST(c AS DOUBLE), 0) AS credits,
  COALESCE(CAST(d AS DOUBLE), 0) AS debits, COALESCE(CAST(t AS DOUBLE), 0) AS transfers, closing AS closing_balance
FROM filled f LEFT JOIN sums USING (account_id, m)
"""


def client_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many clients of each starting month have transactions in the months after it."""
    active = silver_transactions(spark, source_dir).where("client_id is not null and transaction_date is not null").select(
        "client_id", F.trunc("transaction_date", "month").alias("active_month")
    ).distinct()
    started = active.withColumn("cohort_month", F.min("active_month").over(Window.partitionBy("client_id")))
    since = F.months_between("active_month", "cohort_month").cast("int")
    counted = started.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_clients"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_clients"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_clients", (F.col("active_clients") / F.col("cohort_size")).alias("retention")
    )


CLIENT_RETENTION_BY_COHORT_SQL = f"""
WITH s AS (SELECT client_id, transaction_date AS d FROM ({SILVER_TRANSACTIONS_SQL}) x WHERE client_id IS NOT NULL AND d IS NOT NULL),
starts AS (SELECT client_id, date_trunc('month', min(d))::DATE AS cohort_month FROM s GROUP BY client_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM starts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, d) AS INTEGER) AS months_since, cohort_size,
  count(DISTINCT client_id) AS active_clients, count(DISTINCT client_id) / cohort_size AS retention
FROM s JOIN starts USING (client_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""


def suspected_double_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions with different ids but the same account, day, amount, currency and type.

    Sets are counted first and joined back, so no set has to fit one task.
    """
    same = ["account_id", "transaction_date", "amount", "currency_key", "type_key"]
    posted = stage_table(
        silver_transactions(spark, source_dir)
        .where("account_id is not null and transaction_date is not null and amount != 0")
        .select("transaction_id", "account_id", "transaction_date", "amount", F.lower(trimmed("currency")).alias("currency_key"),
                F.lower(trimmed("transaction_type")).alias("type_key")), "postings",
    )
    sets = posted.groupBy(*same).agg(
        F.min("transaction_id").alias("first_transaction_id"), F.count(F.lit(1)).alias("postings")
    ).where("postings > 1").alias("s")
    alike = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in same]
    return posted.alias("p").join(sets, alike).select(
        "p.transaction_id", "p.account_id", "p.transaction_date", "p.amount", "first_transaction_id", "postings"
    )


SUSPECTED_DOUBLE_POSTINGS_SQL = f"""
SELECT transaction_id, account_id, transaction_date, amount, min(transaction_id) OVER same AS first_transaction_id, count(*) OVER same AS postings
FROM ({SILVER_TRANSACTIONS_SQL}) x WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount <> 0
WINDOW same AS (PARTITION BY account_id, transaction_date, amount, lower({_TRIMMED_SQL.format('currency')}), lower({_TRIMMED_SQL.format('transaction_type')}))
QUALIFY postings > 1
"""

CLIENT_ATTRIBUTES = tuple(c for c in B.SILVER_CLIENT_COLUMNS if c not in ("client_id", "run_date"))


def client_dimension_changes_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery day and client attribute, how many clients differ from their previous delivery."""
    deliveries = Window.partitionBy("client_id").orderBy("run_date")
    now = F.struct(*CLIENT_ATTRIBUTES)
    compared = client_rows_per_day(spark, source_dir, raw=False).select(
        "run_date", now.alias("now"), F.lag(now).over(deliveries).alias("old")
    ).where("old is not null")
    changed = compared.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("compared_clients"),
        *(F.count_if(~F.col("now")[c].eqNullSafe(F.col("old")[c])).alias(c) for c in CLIENT_ATTRIBUTES),
    )
    return changed.unpivot(["run_date", "compared_clients"], list(CLIENT_ATTRIBUTES), "attribute", "changed_clients").select(
        "run_date", "attribute", "compared_clients", "changed_clients"
    )


_CLIENT_TIES = ", ".join(f'"{c}" ASC NULLS LAST' for c in CLIENT_ATTRIBUTES)
CLIENT_DIMENSION_CHANGES_BY_DAY_SQL = f"""
WITH days AS (SELECT * FROM ({TYPED_CLIENTS_SQL}) t WHERE client_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client_id, run_date ORDER BY {_CLIENT_TIES}) = 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY run_date) AS n FROM days)
""" + " UNION ALL ".join(f"""
SELECT b.run_date, '{c}' AS attribute, count(*) AS compared_clients, count(*) FILTER (a."{c}" IS DISTINCT FROM b."{c}") AS changed_clients
FROM numbered a JOIN numbered b ON a.client_id = b.client_id AND b.n = a.n + 1 GROUP BY b.run_date
""" for c in CLIENT_ATTRIBUTES)


def _any_date(text: Column) -> Column:
    """A date written year first or day first, with ``-`` or ``/``; a time after it is ignored."""
    day = F.regexp_replace(trimmed(text), r"(?s)[T ].*", "")
    year_first, day_first = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})\z", r"^([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})\z"
    part = lambda pattern, k: F.lpad(F.regexp_extract(day, pattern, k), 2, "0")
    whole = lambda pattern, k: F.regexp_extract(day, pattern, k)
    return F.when(day.rlike(year_first), F.concat_ws("-", whole(year_first, 1), part(year_first, 3), part(year_first, 4))).when(
        day.rlike(day_first), F.concat_ws("-", whole(day_first, 4), part(day_first, 3), part(day_first, 1))
    ).try_cast("date")


def standardise_silver_transactions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Silver transactions with one spelling per category and every date notation read,
    stored by year and month and read back."""
    bronze = bronze_transactions(spark, source_dir)
    require_rows(bronze, "standardised transactions")
    typed = B.conform_transactions(bronze.withColumn("transaction_date", _any_date(F.col("transaction_date")).cast("string")))
    tidy = typed.withColumns({
        "currency": F.upper(trimmed("currency")),
        **{c: F.lower(trimmed(c)) for c in ("transaction_type", "channel", "status")},
        "month": F.month("transaction_date").cast("int"),
    })
    columns = [*B.SILVER_TRANSACTION_COLUMNS, "month"]
    silver = deduplicate(tidy, ["transaction_id"], B.newest_first(columns, "transaction_id")).select(*columns)
    path = f"{root or fresh_root(spark, 'standardised')}/silver/transactions_standardised"
    write_table(silver, path, ["year", "month"])
    return spark.read.schema(silver.schema).parquet(path).select(*columns)


_DAY_SQL = f"regexp_replace({_TRIMMED_SQL.format('transaction_date')}, '[T ].*', '', 's')"
_DATE_SQL = f"""CASE
  WHEN regexp_full_match({_DAY_SQL}, '[0-9]{{4}}(-[0-9]{{1,2}}-|/[0-9]{{1,2}}/)[0-9]{{1,2}}') THEN TRY_CAST(replace({_DAY_SQL}, '/', '-') AS DATE)
  WHEN regexp_full_match({_DAY_SQL}, '[0-9]{{1,2}}(-[0-9]{{1,2}}-|/[0-9]{{1,2}}/)[0-9]{{4}}')
  THEN TRY_CAST(array_to_string(list_reverse(string_split(replace({_DAY_SQL}, '/', '-'), '-')), '-') AS DATE) END"""
STANDARDISE_SILVER_TRANSACTIONS_SQL = f"""
WITH tidy AS (SELECT t.* REPLACE (upper({_TRIMMED_SQL.format('currency')}) AS currency, lower({_TRIMMED_SQL.format('transaction_type')}) AS transaction_type,
    lower({_TRIMMED_SQL.format('channel')}) AS channel, lower({_TRIMMED_SQL.format('status')}) AS status),
    CAST(month(transaction_date) AS INTEGER) AS month
  FROM ({TYPED_TRANSACTIONS_SQL.replace("FROM bank_transactions", f"FROM (SELECT * REPLACE (CAST({_DATE_SQL} AS VARCHAR) AS transaction_date) FROM bank_transactions) b")}) t)
SELECT * FROM tidy QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY run_date DESC, client_id NULLS LAST, account_id NULLS LAST,
  transaction_date NULLS LAST, amount NULLS LAST, currency NULLS LAST, transaction_type NULLS LAST, channel NULLS LAST, status NULLS LAST,
  balance_after NULLS LAST, year NULLS LAST, month NULLS LAST) = 1
"""
