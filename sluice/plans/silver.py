"""Silver layer: typed, deduplicated transactions and clients, and the checks
and profiles that read them.

Each job takes the folder of landed tables (``bank_transactions``,
``bank_clients``).  Jobs that publish a table write it under a fresh folder of
the session's shared checkpoint location and return the rows read back, so the
result is what was stored.  The ``*_SQL`` constants state the same results in
DuckDB SQL over the landed tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.calendar import calendar_parts as _calendar_parts
from sluice.functions.parsing import trimmed
from sluice.operators.aggregates import duplicate_keys as _duplicate_keys
from sluice.operators.aggregates import preview, row_count as _row_count
from sluice.operators.cleaning import deduplicate, fill_nulls
from sluice.operators.joins import left_anti
from sluice.operators.quality import require_rows
from sluice.plans import banking as B
from sluice.plans.catalog import source_table
from sluice.sources.sinks import write_table
from sluice.workspace import fresh_root

# --- reference SQL shared by the Silver checks -------------------------------

# Typing of landed transactions, as DuckDB SQL over bank_transactions.
TYPED_TRANSACTIONS_SQL = """
SELECT transaction_id, client_id, account_id,
  CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date,
  COALESCE(CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(amount) AS DOUBLE) END, 0.0) AS amount,
  currency, transaction_type, channel, status,
  COALESCE(CASE WHEN regexp_full_match(trim(balance_after), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(balance_after) AS DOUBLE) END, 0.0) AS balance_after,
  run_date,
  CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year
FROM bank_transactions
"""

# Silver transactions: newest run_date per key, then smallest other values, nulls last.
SILVER_TRANSACTIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_date DESC,
    client_id ASC NULLS LAST, account_id ASC NULLS LAST, transaction_date ASC NULLS LAST,
    amount ASC NULLS LAST, currency ASC NULLS LAST, transaction_type ASC NULLS LAST,
    channel ASC NULLS LAST, status ASC NULLS LAST, balance_after ASC NULLS LAST,
    year ASC NULLS LAST) AS rn
  FROM ({TYPED_TRANSACTIONS_SQL}) typed
) WHERE rn = 1
"""

# Typing of landed clients, as DuckDB SQL over bank_clients.
TYPED_CLIENTS_SQL = """
SELECT client_id,
  COALESCE(CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+') THEN TRY_CAST(trim(age) AS INTEGER) END, -1) AS age,
  job, marital, education, "default",
  COALESCE(CASE WHEN regexp_full_match(trim(balance), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(balance) AS DOUBLE) END, 0.0) AS balance,
  housing,
  CASE WHEN lower(loan) = 'yes' THEN 1 WHEN lower(loan) = 'no' THEN 0 ELSE -1 END AS loan_flag,
  contact,
  COALESCE(CASE WHEN regexp_full_match(trim(campaign), '[+-]?[0-9]+') THEN TRY_CAST(trim(campaign) AS INTEGER) END, -1) AS campaign,
  COALESCE(CASE WHEN regexp_full_match(trim(pdays), '[+-]?[0-9]+') THEN TRY_CAST(trim(pdays) AS INTEGER) END, -1) AS pdays,
  COALESCE(CASE WHEN regexp_full_match(trim(previous), '[+-]?[0-9]+') THEN TRY_CAST(trim(previous) AS INTEGER) END, 0) AS previous,
  poutcome,
  CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(created_at AS DATE) END AS created_at,
  run_date,
  CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS INTEGER) END AS year
FROM bank_clients
"""

SILVER_CLIENTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY run_date DESC,
    age ASC NULLS LAST, job ASC NULLS LAST, marital ASC NULLS LAST, education ASC NULLS LAST,
    "default" ASC NULLS LAST, balance ASC NULLS LAST, housing ASC NULLS LAST,
    loan_flag ASC NULLS LAST, contact ASC NULLS LAST, campaign ASC NULLS LAST,
    pdays ASC NULLS LAST, previous ASC NULLS LAST, poutcome ASC NULLS LAST,
    created_at ASC NULLS LAST, year ASC NULLS LAST) AS rn
  FROM ({TYPED_CLIENTS_SQL}) typed
) WHERE rn = 1
"""


# --- helpers -----------------------------------------------------------------


def bronze_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "bank_transactions")


def bronze_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "bank_clients")


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lazy Silver transactions computed from every landed snapshot."""
    return B.silver_transactions(bronze_transactions(spark, source_dir))


def silver_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lazy Silver clients computed from every landed snapshot."""
    return B.silver_clients(bronze_clients(spark, source_dir))


def publish_silver(df: DataFrame, path: str, name: str, source: DataFrame | None = None) -> DataFrame:
    """Refuse an empty table, then replace ``path`` partitioned by ``year``.

    Deduplication keeps at least one row per key, so Silver is empty exactly
    when its landed ``source`` is; probing the source for one row costs a
    partial scan, where probing the result would run the whole deduplication
    a second time before the write.
    """
    require_rows(source if source is not None else df, name)
    write_table(df, path, ["year"])
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --- jobs --------------------------------------------------------------------


def conform_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed transaction row typed; repeated rows and keys are kept."""
    return B.conform_transactions(bronze_transactions(spark, source_dir))


CONFORM_TRANSACTIONS_SQL = TYPED_TRANSACTIONS_SQL


def conform_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed client row typed, with ``loan_flag``; nothing is dropped."""
    return B.conform_clients(bronze_clients(spark, source_dir))


CONFORM_CLIENTS_SQL = TYPED_CLIENTS_SQL


def clean_silver_transactions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build and store Silver transactions (partitioned by ``year``)."""
    root = root or fresh_root(spark, "silver")
    bronze = bronze_transactions(spark, source_dir)
    return publish_silver(
        B.silver_transactions(bronze), f"{root}/silver/transactions", "silver transactions", bronze
    ).select(*B.SILVER_TRANSACTION_COLUMNS)


CLEAN_SILVER_TRANSACTIONS_SQL = SILVER_TRANSACTIONS_SQL


def clean_silver_clients(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build and store Silver clients (partitioned by ``year``)."""
    root = root or fresh_root(spark, "silver")
    bronze = bronze_clients(spark, source_dir)
    return publish_silver(
        B.silver_clients(bronze), f"{root}/silver/clients", "silver clients", bronze
    ).select(*B.SILVER_CLIENT_COLUMNS)


CLEAN_SILVER_CLIENTS_SQL = SILVER_CLIENTS_SQL


def fill_numeric_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed transactions with money left null when missing, then every numeric
    column's nulls set to 0; strings and dates keep their nulls."""
    typed = B.conform_transactions(bronze_transactions(spark, source_dir), money_default=None)
    return fill_nulls(typed, 0)


FILL_NUMERIC_ZERO_SQL = (
    TYPED_TRANSACTIONS_SQL.replace("COALESCE(CASE", "(CASE").replace("END, 0.0)", "END)")
    .replace("SELECT transaction_id,", "SELECT * REPLACE (COALESCE(amount, 0) AS amount, "
             "COALESCE(balance_after, 0) AS balance_after, COALESCE(year, 0) AS year) "
             "FROM (SELECT transaction_id,", 1)
    + ") typed"
)


def dedup_exact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows with exact repeats (all twelve columns equal) removed."""
    return deduplicate(bronze_transactions(spark, source_dir))


DEDUP_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM bank_transactions"


def distinct_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct raw ``year`` texts of each landed dataset."""
    tx = bronze_transactions(spark, source_dir).select(F.lit("transactions").alias("dataset"), "year")
    cl = bronze_clients(spark, source_dir).select(F.lit("clients").alias("dataset"), "year")
    return tx.distinct().unionByName(cl.distinct())


DISTINCT_YEARS_SQL = """
SELECT DISTINCT 'transactions' AS dataset, year FROM bank_transactions
UNION ALL
SELECT DISTINCT 'clients' AS dataset, year FROM bank_clients
"""


def row_count(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Row count of the stored Silver transactions table."""
    stored = clean_silver_transactions(spark, source_dir, root)
    return _row_count(stored)


ROW_COUNT_SQL = "SELECT count(*) AS rows FROM (SELECT DISTINCT transaction_id FROM bank_transactions)"


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction keys on two or more landed rows, with their row and day counts."""
    return _duplicate_keys(
        bronze_transactions(spark, source_dir),
        ["transaction_id"],
        {"run_dates": F.count_distinct("run_date")},
    )


DUPLICATE_KEYS_SQL = """
SELECT transaction_id, count(*) AS rows, count(DISTINCT run_date) AS run_dates
FROM bank_transactions GROUP BY transaction_id HAVING count(*) > 1
"""


def preview_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` Silver transactions with the smallest keys (nulls last)."""
    return preview(silver_transactions(spark, source_dir), n, [F.col("transaction_id").asc_nulls_last()])


PREVIEW_ROWS_SQL = f"SELECT * FROM ({SILVER_TRANSACTIONS_SQL}) s ORDER BY transaction_id ASC NULLS LAST LIMIT 10"


def calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each Silver transaction's ISO week and week-year, month and calendar year."""
    tx = silver_transactions(spark, source_dir)
    return tx.select("transaction_id", "transaction_date").withColumns(
        _calendar_parts("transaction_date")
    )


CALENDAR_PARTS_SQL = f"""
SELECT transaction_id, transaction_date,
  CAST(weekofyear(transaction_date) AS INTEGER) AS iso_week,
  CAST(isoyear(transaction_date) AS INTEGER) AS iso_year,
  CAST(month(transaction_date) AS INTEGER) AS month,
  CAST(year(transaction_date) AS INTEGER) AS cal_year
FROM ({SILVER_TRANSACTIONS_SQL}) s
"""


def bronze_snapshot_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct keys per landed day and raw filed year, all snapshots."""
    return bronze_transactions(spark, source_dir).groupBy("run_date", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("transaction_id").alias("distinct_ids")
    )


BRONZE_SNAPSHOT_COUNTS_SQL = """
SELECT run_date, year, count(*) AS rows, count(DISTINCT transaction_id) AS distinct_ids
FROM bank_transactions GROUP BY run_date, year
"""


def referential_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver transactions whose non-null client id names no Silver client."""
    tx = silver_transactions(spark, source_dir)
    return left_anti(tx, silver_clients(spark, source_dir), ["client_id"]).select(
        "transaction_id", "client_id", "transaction_date", "amount"
    )


REFERENTIAL_ORPHANS_SQL = f"""
SELECT transaction_id, client_id, transaction_date, amount FROM ({SILVER_TRANSACTIONS_SQL}) t
WHERE client_id IS NOT NULL
  AND client_id NOT IN (SELECT client_id FROM ({SILVER_CLIENTS_SQL}) c WHERE client_id IS NOT NULL)
"""


def dormant_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver clients that no Silver transaction names."""
    cl = silver_clients(spark, source_dir).where(F.col("client_id").isNotNull())
    used = silver_transactions(spark, source_dir).select("client_id")
    return cl.join(used, "client_id", "left_anti").select("client_id", "created_at", "year")


DORMANT_CLIENTS_SQL = f"""
SELECT client_id, created_at, year FROM ({SILVER_CLIENTS_SQL}) c
WHERE client_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({SILVER_TRANSACTIONS_SQL}) t WHERE t.client_id = c.client_id)
"""

PROFILED_COLUMNS = ("currency", "transaction_type", "channel", "status")


def category_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw spelling of each categorical field, beside its standard form
    (trimmed, lower-cased), to show which spellings need mapping.

    The four columns are unpivoted in one scan and counted in one aggregate.
    """
    tx = silver_transactions(spark, source_dir).select(*PROFILED_COLUMNS)
    long = tx.unpivot([], list(PROFILED_COLUMNS), "column_name", "raw_value")
    return long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows")).select(
        "column_name", "raw_value", F.lower(trimmed("raw_value")).alias("standard_value"), "rows"
    )


CATEGORY_VALUE_PROFILE_SQL = f"""
WITH s AS ({SILVER_TRANSACTIONS_SQL}),
long AS (
  SELECT 'currency' AS column_name, currency AS raw_value FROM s
  UNION ALL SELECT 'transaction_type', transaction_type FROM s
  UNION ALL SELECT 'channel', channel FROM s
  UNION ALL SELECT 'status', status FROM s)
SELECT column_name, raw_value, lower(trim(raw_value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS standard_value, count(*) AS rows
FROM long GROUP BY column_name, raw_value
"""
