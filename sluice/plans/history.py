"""Delivery history of the landed tables: snapshot diffs, client versions
(slowly changing dimension), corrected re-deliveries, late arrivals and the
point-in-time join of transactions to the client version valid when they landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.parsing import parse_date
from sluice.operators.cleaning import conform, deduplicate
from sluice.operators.history import snapshot_diff, validity_intervals, versions_on
from sluice.plans import banking as B
from sluice.workspace import stage_table
from sluice.plans.silver import (
    SILVER_TRANSACTIONS_SQL,
    TYPED_CLIENTS_SQL,
    bronze_clients,
    bronze_transactions,
    silver_transactions,
)

# Raw client columns compared between deliveries, in table order.
CLIENT_DIFF_COLUMNS = tuple(c for c in B.CLIENT_FIELDS if c != "client_id")
# Client attributes carried by each version.
VERSION_COLUMNS = ("age", "balance", "loan_flag", "contact", "campaign", "pdays", "previous", "poutcome")


def client_rows_per_day(spark: SparkSession, source_dir: str, raw: bool) -> DataFrame:
    """One delivery per (client, run_date), chosen by Silver's tie rule on typed
    values; ``raw`` returns that delivery's landed text instead of typed values."""
    bronze = bronze_clients(spark, source_dir).where(F.col("client_id").isNotNull())
    order = B.newest_first(B.SILVER_CLIENT_COLUMNS, "client_id")[1:]
    if not raw:
        return deduplicate(B.conform_clients(bronze), ["client_id", "run_date"], order)
    with_raw = bronze.withColumn("__raw", F.struct(*[F.col(c) for c in CLIENT_DIFF_COLUMNS]))
    spec = {**B.client_spec(), "__raw": None}
    picked = deduplicate(conform(with_raw, spec, keep_unlisted=False), ["client_id", "run_date"], order)
    return picked.select("client_id", "run_date", *[F.col("__raw")[c].alias(c) for c in CLIENT_DIFF_COLUMNS])


def client_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client and delivery day, the raw columns that changed since the
    client's previous delivery."""
    per_day = client_rows_per_day(spark, source_dir, raw=True)
    return snapshot_diff(per_day, "client_id", "run_date", CLIENT_DIFF_COLUMNS)


_TIE_CLIENT = """age ASC NULLS LAST, job ASC NULLS LAST, marital ASC NULLS LAST, education ASC NULLS LAST,
    "default" ASC NULLS LAST, balance ASC NULLS LAST, housing ASC NULLS LAST, loan_flag ASC NULLS LAST,
    contact ASC NULLS LAST, campaign ASC NULLS LAST, pdays ASC NULLS LAST, previous ASC NULLS LAST,
    poutcome ASC NULLS LAST, created_at ASC NULLS LAST, year ASC NULLS LAST"""

_RAW_CLIENTS_SQL = TYPED_CLIENTS_SQL.replace(
    "SELECT client_id,",
    'SELECT {\'age\': age, \'job\': job, \'marital\': marital, \'education\': education, '
    '\'default\': "default", \'balance\': balance, \'housing\': housing, \'loan\': loan, '
    '\'contact\': contact, \'campaign\': campaign, \'pdays\': pdays, \'previous\': previous, '
    '\'poutcome\': poutcome, \'created_at\': created_at, \'year\': year} AS raw, client_id,',
    1,
)

_DIFF_TERMS = ",\n  ".join(
    f'CASE WHEN raw."{c}" IS DISTINCT FROM prev."{c}" THEN \'{c}\' END' for c in CLIENT_DIFF_COLUMNS
)

CLIENT_SNAPSHOT_DIFF_SQL = f"""
WITH t AS (SELECT * FROM ({_RAW_CLIENTS_SQL}) x WHERE client_id IS NOT NULL),
d AS (SELECT client_id, run_date, raw FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id, run_date ORDER BY {_TIE_CLIENT}) AS rn FROM t) r
  WHERE rn = 1),
p AS (SELECT client_id, run_date, raw, lag(run_date) OVER w AS prev_run_date, lag(raw) OVER w AS prev
      FROM d WINDOW w AS (PARTITION BY client_id ORDER BY run_date)),
c AS (SELECT client_id, run_date, prev_run_date, list_filter([
  {_DIFF_TERMS}
  ], lambda x: x IS NOT NULL) AS changed FROM p WHERE prev_run_date IS NOT NULL)
SELECT * FROM c WHERE len(changed) > 0
"""


def client_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client attribute versions with their validity intervals."""
    per_day = client_rows_per_day(spark, source_dir, raw=False)
    compared = [c for c in B.SILVER_CLIENT_COLUMNS if c not in ("client_id", "run_date")]
    return validity_intervals(per_day, "client_id", "run_date", compared, VERSION_COLUMNS)


def client_history_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each client's versions as validity intervals, exactly one current per client."""
    return client_versions(spark, source_dir).select(
        "client_id", "valid_from", "valid_to", "is_current", *VERSION_COLUMNS
    )


CLIENT_HISTORY_VALIDITY_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_CLIENTS_SQL}) x WHERE client_id IS NOT NULL),
d AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id, run_date ORDER BY {_TIE_CLIENT}) AS rn FROM t) r
  WHERE rn = 1),
s AS (SELECT *, {{'a': age, 'j': job, 'm': marital, 'e': education, 'd': "default", 'b': balance,
        'h': housing, 'l': loan_flag, 'c': contact, 'ca': campaign, 'p': pdays, 'pr': previous,
        'po': poutcome, 'cr': created_at, 'y': year}} AS st FROM d),
f AS (SELECT *, lag(st) OVER (PARTITION BY client_id ORDER BY run_date) AS prev_st FROM s),
v AS (SELECT * FROM f WHERE prev_st IS NULL OR prev_st IS DISTINCT FROM st)
SELECT client_id, run_date AS valid_from,
  lead(run_date) OVER (PARTITION BY client_id ORDER BY run_date) AS valid_to,
  lead(run_date) OVER (PARTITION BY client_id ORDER BY run_date) IS NULL AS is_current,
  age, balance, loan_flag, contact, campaign, pdays, previous, poutcome
FROM v
"""

TRANSACTION_SOURCE_COLUMNS = tuple(c for c in B.TRANSACTION_FIELDS if c != "transaction_id")


def transaction_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions re-delivered with different raw values, and what changed.

    Rows are first reduced to distinct versions per key (one aggregate), then
    counted per key; amount and status changes are read off the smallest and
    largest version value, which needs no distinct count.
    """
    raw = bronze_transactions(spark, source_dir).where(F.col("transaction_id").isNotNull())
    versions = raw.groupBy("transaction_id", *TRANSACTION_SOURCE_COLUMNS).agg(
        F.min("run_date").alias("__first"), F.max("run_date").alias("__last")
    )
    per_key = versions.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("__first").alias("first_run_date"),
        F.max("__last").alias("last_run_date"),
        (F.min(F.struct("amount")) != F.max(F.struct("amount"))).alias("amount_changed"),
        (F.min(F.struct("status")) != F.max(F.struct("status"))).alias("status_changed"),
    )
    return per_key.where(F.col("versions") >= 2)


TRANSACTION_CORRECTIONS_SQL = f"""
WITH v AS (SELECT transaction_id, {", ".join(TRANSACTION_SOURCE_COLUMNS)}, min(run_date) AS f, max(run_date) AS l
  FROM bank_transactions WHERE transaction_id IS NOT NULL
  GROUP BY ALL)
SELECT transaction_id, count(*) AS versions, min(f) AS first_run_date, max(l) AS last_run_date,
  count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) > 1 AS amount_changed,
  count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) > 1 AS status_changed
FROM v GROUP BY transaction_id HAVING count(*) >= 2
"""


def late_arrivals_by_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed day: rows, new keys, and rows dated before the watermark (the
    latest date landed on earlier days), with the largest lateness in days.

    Every table joined here has one row per landed day, except the rows
    themselves, which meet the day table in a many-to-one join.
    """
    rows = stage_table(bronze_transactions(spark, source_dir).select(
        "transaction_id", "run_date", parse_date("transaction_date").alias("d")
    ), "late-arrivals-input")
    days = rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"), F.max("d").alias("__max_d"))
    earlier = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("watermark", F.max("__max_d").over(earlier)).drop("__max_d")
    first_seen = rows.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min("run_date").alias("run_date")
    )
    new_keys = first_seen.groupBy("run_date").agg(F.count(F.lit(1)).alias("new_keys"))
    late = rows.join(days.select("run_date", "watermark"), "run_date").where(F.col("d") < F.col("watermark"))
    late_stats = late.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.datediff(F.max("watermark"), F.min("d")).alias("max_late_days"),
    )
    return (
        days.join(new_keys, "run_date", "left")
        .join(late_stats, "run_date", "left")
        .select(
            "run_date", "watermark", "rows",
            F.coalesce("new_keys", F.lit(0)).alias("new_keys"),
            F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
            F.col("max_late_days").cast("int"),
        )
    )


LATE_ARRIVALS_BY_SNAPSHOT_SQL = """
WITH r AS (SELECT transaction_id, run_date,
  CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(transaction_date AS DATE) END AS d
  FROM bank_transactions),
days AS (SELECT run_date, count(*) AS rows, max(d) AS mx FROM r GROUP BY 1),
w AS (SELECT run_date, rows, max(mx) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM days),
nk AS (SELECT f AS run_date, count(*) AS new_keys FROM (SELECT transaction_id, min(run_date) AS f FROM r
       WHERE transaction_id IS NOT NULL GROUP BY 1) x GROUP BY 1),
lt AS (SELECT r.run_date, count(*) AS late_rows, CAST(date_diff('day', min(r.d), max(w.watermark)) AS INTEGER) AS max_late_days
       FROM r JOIN w ON r.run_date = w.run_date WHERE r.d < w.watermark GROUP BY 1)
SELECT w.run_date, w.watermark, w.rows, COALESCE(nk.new_keys, 0) AS new_keys,
  COALESCE(lt.late_rows, 0) AS late_rows, lt.max_late_days
FROM w LEFT JOIN nk ON w.run_date = nk.run_date LEFT JOIN lt ON w.run_date = lt.run_date
"""


def client_changes_join_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each Silver transaction with the client version valid on its landing day.

    A range join would pair every transaction of a client with all of that
    client's versions.  Instead one ordered pass carries versions forward to the
    distinct (client, landing day) pairs, and transactions then join that table on
    the exact (client, day) key, which is many-to-one.
    """
    tx = stage_table(
        silver_transactions(spark, source_dir).select("transaction_id", "client_id", "run_date"), "pit-join-input"
    )
    days = tx.where(F.col("client_id").isNotNull()).select("client_id", "run_date").distinct()
    valid = versions_on(days, client_versions(spark, source_dir), "client_id", "run_date", ["loan_flag", "contact"])
    return tx.join(valid, ["client_id", "run_date"], "left").select(
        "transaction_id", "client_id", "run_date",
        F.coalesce("loan_flag", F.lit(-1)).cast("int").alias("loan_flag"),
        F.coalesce("contact", F.lit("UNKNOWN")).alias("contact"),
        "valid_from",
    )


CLIENT_CHANGES_JOIN_MART_SQL = f"""
WITH v AS ({CLIENT_HISTORY_VALIDITY_SQL})
SELECT t.transaction_id, t.client_id, t.run_date, COALESCE(v.loan_flag, -1) AS loan_flag,
  COALESCE(v.contact, 'UNKNOWN') AS contact, v.valid_from
FROM ({SILVER_TRANSACTIONS_SQL}) t LEFT JOIN v ON t.client_id = v.client_id
  AND v.valid_from <= t.run_date AND (v.valid_to IS NULL OR v.valid_to > t.run_date)
"""


def delivery_survival_by_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed day: rows landed, rows still current in Silver (the newest
    delivery of their key) and rows superseded by a later or preferred copy."""
    bronze = bronze_transactions(spark, source_dir)
    landed = bronze.groupBy("run_date").agg(F.count(F.lit(1)).alias("landed_rows"))
    current = silver_transactions(spark, source_dir).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("silver_rows")
    )
    j = landed.join(current, "run_date", "left").withColumn(
        "silver_rows", F.coalesce(F.col("silver_rows"), F.lit(0)).cast("bigint")
    )
    return j.select("run_date", "landed_rows", "silver_rows",
                    (F.col("landed_rows") - F.col("silver_rows")).alias("superseded_rows"))


DELIVERY_SURVIVAL_BY_SNAPSHOT_SQL = f"""
WITH l AS (SELECT run_date, count(*) AS landed_rows FROM bank_transactions GROUP BY 1),
c AS (SELECT run_date, count(*) AS silver_rows FROM ({SILVER_TRANSACTIONS_SQL}) s GROUP BY 1)
SELECT l.run_date, l.landed_rows, COALESCE(c.silver_rows, 0) AS silver_rows,
  l.landed_rows - COALESCE(c.silver_rows, 0) AS superseded_rows
FROM l LEFT JOIN c ON l.run_date = c.run_date
"""
