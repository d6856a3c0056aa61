"""Client, segment and account analytics over Silver and the enriched table.

Aggregations are done per client *before* any join to client attributes, so a
client holding a large share of all transactions is combined on the map side and
the join only sees one row per client.  Ordered per-account work goes through
:mod:`sluice.operators.windows`, which splits accounts by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.parsing import exact_sum, trimmed
from sluice.operators.windows import latest_by, previous_row, running_total, top_k_per_group, trailing_day_totals
from sluice.plans import banking as B
from sluice.plans.gold import ENRICHED_SQL, flagged
from sluice.plans.silver import SILVER_CLIENTS_SQL, SILVER_TRANSACTIONS_SQL, silver_clients, silver_transactions
from sluice.workspace import stage_table

def client_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client: transactions, total, first and last date, high-value count,
    weekend share, and whether the client exists in Silver clients."""
    e = flagged(spark, source_dir).where(F.col("client_id").isNotNull())
    per_client = e.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("txns"),
        exact_sum("amount").alias("total_amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.sum("high_value_txn_flag").cast("bigint").alias("high_value_count"),
        F.sum("weekend_flag").alias("__weekend"),
    )
    known = silver_clients(spark, source_dir).select("client_id", F.lit(True).alias("matched"))
    return per_client.join(known, "client_id", "left").select(
        "client_id", "txns", "total_amount", "first_date", "last_date", "high_value_count",
        (F.col("__weekend") / F.col("txns")).alias("weekend_share"),
        F.coalesce(F.col("matched"), F.lit(False)).alias("matched"),
    )


CLIENT_ACTIVITY_SUMMARY_SQL = f"""
SELECT e.client_id, count(*) AS txns, CAST(SUM(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS total_amount,
  min(transaction_date) AS first_date, max(transaction_date) AS last_date,
  CAST(SUM(high_value_txn_flag) AS BIGINT) AS high_value_count,
  SUM(weekend_flag) / count(*) AS weekend_share,
  e.client_id IN (SELECT client_id FROM ({SILVER_CLIENTS_SQL}) c WHERE client_id IS NOT NULL) AS matched
FROM ({ENRICHED_SQL}) e WHERE e.client_id IS NOT NULL GROUP BY e.client_id
"""


def top_clients_by_month(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` clients with the largest totals in each (stored year, month)."""
    e = flagged(spark, source_dir).where(
        F.col("year").isNotNull() & F.col("transaction_date").isNotNull() & F.col("client_id").isNotNull()
    )
    totals = e.groupBy("year", F.month("transaction_date").cast("int").alias("month"), "client_id").agg(
        exact_sum("amount").alias("__total")
    )
    ranked = top_k_per_group(
        totals, ["year", "month"], [F.col("__total").desc(), F.col("client_id").asc()], k
    )
    return ranked.select(
        "year", "month", F.col("rank").cast("int"), "client_id",
        F.col("__total").cast("double").alias("total_amount"),
    )


TOP_CLIENTS_BY_MONTH_SQL = f"""
SELECT year, month, CAST(rank AS INTEGER) AS rank, client_id, CAST(total AS DOUBLE) AS total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY total DESC, client_id ASC) AS rank FROM (
    SELECT year, CAST(month(transaction_date) AS INTEGER) AS month, client_id,
      SUM(CAST(amount AS DECIMAL(38,2))) AS total
    FROM ({ENRICHED_SQL}) e
    WHERE year IS NOT NULL AND transaction_date IS NOT NULL AND client_id IS NOT NULL
    GROUP BY 1, 2, 3) t) r
WHERE rank <= 10
"""


def _per_client(tx: DataFrame) -> DataFrame:
    """Transactions pre-aggregated per client id (null is one group)."""
    return tx.groupBy("client_id").agg(
        F.count("transaction_id").alias("__n"),
        exact_sum("amount").alias("__amount"),
        F.sum(F.when(F.col("amount") > B.HIGH_VALUE_THRESHOLD, 1).otherwise(0)).alias("__hv"),
    )


def _segment_totals(per_client: DataFrame, keys) -> DataFrame:
    return per_client.groupBy(*keys).agg(
        F.sum("__n").cast("bigint").alias("nb_transactions"),
        exact_sum("__amount").alias("total_amount"),
        F.sum("__hv").cast("bigint").alias("high_value_count"),
        F.count("client_id").alias("clients"),
    )


def segment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per (job, education, marital) of the transaction's Silver client."""
    per_client = _per_client(silver_transactions(spark, source_dir))
    attrs = silver_clients(spark, source_dir).where(F.col("client_id").isNotNull()).select(
        "client_id", "job", "education", "marital"
    )
    return _segment_totals(per_client.join(attrs, "client_id", "left"), ["job", "education", "marital"])


SEGMENT_TOTALS_SQL = f"""
SELECT c.job, c.education, c.marital, count(e.transaction_id) AS nb_transactions,
  CAST(SUM(CAST(e.amount AS DECIMAL(38,2))) AS DOUBLE) AS total_amount,
  CAST(SUM(e.high_value_txn_flag) AS BIGINT) AS high_value_count,
  count(DISTINCT e.client_id) AS clients
FROM ({ENRICHED_SQL}) e LEFT JOIN ({SILVER_CLIENTS_SQL}) c ON e.client_id = c.client_id
GROUP BY 1, 2, 3
"""

# Age bands by whole years; the upper bound of each band is exclusive.
AGE_BANDS = (("<25", 25), ("25-34", 35), ("35-44", 45), ("45-54", 55), ("55-64", 65))


def age_band(age_col: str = "age"):
    """'unknown' for a missing client or negative age, else the band of the age."""
    age = F.col(age_col)
    expr = F.when(age.isNull() | (age < 0), "unknown")
    for label, upper in AGE_BANDS:
        expr = expr.when(age < upper, label)
    return expr.otherwise("65+")


def age_band_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per age band of the transaction's Silver client."""
    per_client = _per_client(silver_transactions(spark, source_dir))
    ages = silver_clients(spark, source_dir).where(F.col("client_id").isNotNull()).select("client_id", "age")
    banded = per_client.join(ages, "client_id", "left").withColumn("age_band", age_band())
    return _segment_totals(banded, ["age_band"])


AGE_BAND_TOTALS_SQL = f"""
SELECT CASE WHEN c.age IS NULL OR c.age < 0 THEN 'unknown' WHEN c.age < 25 THEN '<25'
  WHEN c.age < 35 THEN '25-34' WHEN c.age < 45 THEN '35-44' WHEN c.age < 55 THEN '45-54'
  WHEN c.age < 65 THEN '55-64' ELSE '65+' END AS age_band,
  count(e.transaction_id) AS nb_transactions,
  CAST(SUM(CAST(e.amount AS DECIMAL(38,2))) AS DOUBLE) AS total_amount,
  CAST(SUM(e.high_value_txn_flag) AS BIGINT) AS high_value_count,
  count(DISTINCT e.client_id) AS clients
FROM ({ENRICHED_SQL}) e LEFT JOIN ({SILVER_CLIENTS_SQL}) c ON e.client_id = c.client_id
GROUP BY 1
"""


def account_latest_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's latest transaction (date, then largest id) and its balance."""
    tx = silver_transactions(spark, source_dir).where(F.col("transaction_date").isNotNull())
    latest = latest_by(tx, ["account_id"], ["transaction_date", "transaction_id"], ["client_id", "balance_after"])
    return latest.select(
        "account_id", "client_id", F.col("transaction_date").alias("last_date"),
        F.col("transaction_id").alias("last_transaction_id"), "balance_after",
        (F.col("balance_after") < 0).alias("overdrawn"),
    )


ACCOUNT_LATEST_BALANCE_SQL = f"""
SELECT account_id, client_id, transaction_date AS last_date, transaction_id AS last_transaction_id,
  balance_after, balance_after < 0 AS overdrawn FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id
    ORDER BY transaction_date DESC, transaction_id DESC NULLS LAST) AS rn
  FROM ({SILVER_TRANSACTIONS_SQL}) s WHERE transaction_date IS NOT NULL) r
WHERE rn = 1
"""


def running_amount_per_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative amount per account in (date, transaction id) order."""
    tx = silver_transactions(spark, source_dir).where(F.col("transaction_date").isNotNull()).select(
        "account_id", "transaction_id", "transaction_date", "amount"
    )
    tx = stage_table(tx, "running-amount-input")
    return running_total(tx, "account_id", "transaction_date", "transaction_id", "amount", "running_amount")


RUNNING_AMOUNT_PER_ACCOUNT_SQL = f"""
SELECT account_id, transaction_id, transaction_date, amount,
  CAST(SUM(CAST(amount AS DECIMAL(38,2))) OVER (PARTITION BY account_id
    ORDER BY transaction_date, transaction_id ASC NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_amount
FROM ({SILVER_TRANSACTIONS_SQL}) s WHERE transaction_date IS NOT NULL
"""


def rolling_30day_client_totals(spark: SparkSession, source_dir: str, span_days: int = 30) -> DataFrame:
    """Per client and active day, count and amount over the trailing 30 days."""
    tx = silver_transactions(spark, source_dir).where(
        F.col("client_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    daily = tx.groupBy("client_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("__n"), exact_sum("amount").alias("__amount")
    )
    rolled = trailing_day_totals(daily, "client_id", "transaction_date", span_days,
                                 {"txns_30d": "__n", "__amount_30d": "__amount"})
    return rolled.select(
        "client_id", "transaction_date", F.col("txns_30d").cast("bigint"),
        F.col("__amount_30d").cast("double").alias("amount_30d"),
    )


ROLLING_30DAY_CLIENT_TOTALS_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_TRANSACTIONS_SQL}) x
           WHERE client_id IS NOT NULL AND transaction_date IS NOT NULL),
d AS (SELECT DISTINCT client_id, transaction_date FROM s)
SELECT d.client_id, d.transaction_date, count(*) AS txns_30d,
  CAST(SUM(CAST(s.amount AS DECIMAL(38,2))) AS DOUBLE) AS amount_30d
FROM d JOIN s ON s.client_id = d.client_id
  AND s.transaction_date BETWEEN d.transaction_date - INTERVAL 29 DAY AND d.transaction_date
GROUP BY 1, 2
"""


def client_amount_outliers(
    spark: SparkSession, source_dir: str, min_rows: int = 5, z_limit: float = 3.0
) -> DataFrame:
    """Transactions more than ``z_limit`` population standard deviations from
    their client's mean amount (clients with at least ``min_rows`` rows)."""
    tx = stage_table(
        silver_transactions(spark, source_dir).where(F.col("client_id").isNotNull()).select(
            "transaction_id", "client_id", "amount"),
        "outlier-input",
    )
    small = F.col("amount").try_cast("decimal(15,2)")
    cents = F.when(small.cast("double") == F.col("amount"), small)
    stats = tx.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("__n"), F.count(cents).alias("__fit"), F.sum(cents).alias("__s"), F.sum(cents * cents).alias("__ss"),
        exact_sum("amount").alias("__sum"), F.stddev_pop("amount").alias("__std"),
    )
    # Mean and population variance from exact decimal sums: the result does not
    # depend on the order partial sums are merged in, and a client whose amounts
    # are all equal gets a variance of exactly zero.  Clients with amounts that have
    # no exact square here get the deviation of doubles instead.
    n = F.col("__n")
    spread = (n * F.col("__ss") - F.col("__s") * F.col("__s")).cast("double")
    stats = stats.select(
        "client_id", "__n",
        (F.col("__sum") / n).alias("client_mean"),
        F.when(F.col("__fit") == n, F.sqrt(spread / (n.cast("double") * n.cast("double")))).otherwise(F.col("__std")).alias("client_std"),
    ).where((F.col("__n") >= min_rows) & (F.col("client_std") > 0))
    z = (F.col("amount") - F.col("client_mean")) / F.col("client_std")
    return (
        tx.select("transaction_id", "client_id", "amount")
        .join(stats, "client_id")
        .select("transaction_id", "client_id", "amount", "client_mean", "client_std", z.alias("z"))
        .where(F.abs(F.col("z")) > z_limit)
    )


CLIENT_AMOUNT_OUTLIERS_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_TRANSACTIONS_SQL}) x WHERE client_id IS NOT NULL),
d AS (SELECT client_id, count(*) AS n, SUM(CAST(amount AS DECIMAL(38,2))) AS sm,
        SUM(CAST(amount AS DECIMAL(38,2)) * CAST(amount AS DECIMAL(38,2))) AS ss FROM s GROUP BY 1),
st AS (SELECT client_id, n, CAST(sm AS DOUBLE) / n AS m,
         sqrt(CAST(n * ss - sm * sm AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE))) AS sd FROM d)
SELECT s.transaction_id, s.client_id, s.amount, st.m AS client_mean, st.sd AS client_std,
  (s.amount - st.m) / st.sd AS z
FROM s JOIN st ON s.client_id = st.client_id
WHERE st.n >= 5 AND st.sd > 0 AND abs((s.amount - st.m) / st.sd) > 3
"""

# Tolerance, in currency units, when checking a balance against its predecessor.
BALANCE_TOLERANCE = 0.005


def signed_amount():
    """Effect of a transaction on its account: credits add, debits and transfers subtract."""
    kind = F.lower(trimmed("transaction_type"))
    return F.when(kind == "credit", F.col("amount")).when(kind.isin("debit", "transfer"), -F.col("amount"))


def amount_balance_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account, whether each balance equals the previous balance plus the
    signed amount, for consecutive transactions in (date, id) order.

    A pair is *checked* when both balances and the type are known; it is
    *consistent* when the balances differ by the signed amount within half a
    cent.  The output has one row per account with its transaction count,
    checked and inconsistent pairs and their share.
    """
    tx = silver_transactions(spark, source_dir).where(
        F.col("transaction_date").isNotNull() & F.col("account_id").isNotNull()
    ).select("account_id", "transaction_id", "transaction_date", "transaction_type", "amount", "balance_after")
    tx = stage_table(tx, "balance-consistency-input")
    with_prev = previous_row(tx, "account_id", "transaction_date", "transaction_id", ["balance_after"])
    delta = F.col("balance_after") - F.col("prev_balance_after")
    checked = F.col("prev_balance_after").isNotNull() & signed_amount().isNotNull()
    bad = checked & (F.abs(delta - signed_amount()) > BALANCE_TOLERANCE)
    return with_prev.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(checked).alias("checked_pairs"),
        F.count_if(bad).alias("inconsistent_pairs"),
    ).withColumn("inconsistent_share", F.try_divide(F.col("inconsistent_pairs"), F.col("checked_pairs")))


def channel_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly transactions per standardised channel (trimmed, lower-cased) and
    each channel's share of the month's rows, since Gold adds all channels up.

    Month totals come from the channel totals themselves (one row per month and
    channel), so the share costs no second pass over the transactions.
    """
    tx = silver_transactions(spark, source_dir)
    per = tx.groupBy(
        F.year("transaction_date").cast("int").alias("year"),
        F.month("transaction_date").cast("int").alias("month"),
        F.lower(trimmed("channel")).alias("channel"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("transaction_id").alias("nb_transactions"),
        exact_sum("amount").alias("total_amount"),
    )
    months = per.groupBy(F.col("year").alias("__y"), F.col("month").alias("__m")).agg(
        F.sum("rows").alias("__month_rows")
    )
    j = per.join(
        months, F.col("year").eqNullSafe(F.col("__y")) & F.col("month").eqNullSafe(F.col("__m")), "left"
    )
    return j.select(
        "year", "month", "channel", "nb_transactions", "total_amount",
        (F.col("rows") / F.col("__month_rows")).alias("share_of_month"),
    )


CHANNEL_MIX_BY_MONTH_SQL = f"""
WITH s AS (SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
             lower(trim(channel, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS channel, transaction_id, amount FROM ({SILVER_TRANSACTIONS_SQL}) x)
SELECT year, month, channel, count(transaction_id) AS nb_transactions,
  CAST(SUM(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS total_amount,
  count(*) / (SUM(count(*)) OVER (PARTITION BY year, month)) AS share_of_month
FROM s GROUP BY 1, 2, 3
"""


def status_outcomes_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and channel, how many transactions failed or were reversed, and
    their shares of all.  Status and channel are trimmed and lower-cased first."""
    tidy = lambda c: F.lower(trimmed(c))
    counted = silver_transactions(spark, source_dir).groupBy(
        F.year("transaction_date").cast("int").alias("year"), F.month("transaction_date").cast("int").alias("month"),
        tidy("channel").alias("channel"),
    ).agg(
        F.count(F.lit(1)).alias("txns"), F.count_if(tidy("status") == "failed").alias("failed"),
        F.count_if(tidy("status") == "reversed").alias("reversed"),
    )
    return counted.withColumns({"failed_share": F.col("failed") / F.col("txns"), "reversed_share": F.col("reversed") / F.col("txns")})


STATUS_OUTCOMES_BY_MONTH_SQL = f"""
WITH s AS (SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
             lower(regexp_replace(channel, '^[ \\t-\\r]+|[ \\t-\\r]+$', '', 'g')) AS channel,
             lower(regexp_replace(status, '^[ \\t-\\r]+|[ \\t-\\r]+$', '', 'g')) AS status FROM ({SILVER_TRANSACTIONS_SQL}) x)
SELECT year, month, channel, count(*) AS txns, count(*) FILTER (status = 'failed') AS failed,
  count(*) FILTER (status = 'reversed') AS reversed, count(*) FILTER (status = 'failed') / count(*) AS failed_share,
  count(*) FILTER (status = 'reversed') / count(*) AS reversed_share
FROM s GROUP BY year, month, channel
"""
