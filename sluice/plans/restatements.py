"""Which published months each delivery changed, by how much and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.parsing import exact_sum
from sluice.operators.cleaning import deduplicate
from sluice.plans import banking as B
from sluice.plans.silver import TYPED_TRANSACTIONS_SQL, bronze_transactions


def month_restatements(bronze: DataFrame) -> DataFrame:
    """Per delivery day and month, the transactions that entered, departed or changed
    their amount, and the month's total before and after.

    A month is the stored year with the month of the transaction date.  The first
    delivery restates nothing and gives no rows; neither do months that a delivery
    leaves alone.  A total is null while a month has no transactions.

    The newest delivery of a key wins, so a key's row changes only on days that deliver
    it.  Each such row is compared with the key's row before, which takes one ordered
    pass over the deliveries instead of a Silver table for every day.  Totals then add
    up one row per month and day.
    """
    order = B.newest_first(B.SILVER_TRANSACTION_COLUMNS, "transaction_id")[1:]
    month = F.struct("year", F.month("transaction_date").cast("int").alias("month"))
    delivered = deduplicate(B.conform_transactions(bronze), ["transaction_id", "run_date"], order).select(
        "transaction_id", "run_date", F.struct(month.alias("at"), "amount").alias("new")
    )
    old = F.lag("new").over(Window.partitionBy("transaction_id").orderBy("run_date"))
    steps = delivered.withColumn("old", old).withColumn("stayed", F.col("old.at").eqNullSafe(F.col("new.at")))
    changed = steps.where(~F.col("stayed") | (F.col("old.amount") != F.col("new.amount")))
    side = lambda name, sign: F.when(F.col(name).isNotNull(), F.struct(
        F.col(f"{name}.at").alias("at"), (F.col(f"{name}.amount") * sign).alias("amount"), F.lit(sign).alias("sign")
    ))
    sides = changed.select("run_date", "stayed", F.explode(F.array(side("old", -1), side("new", 1))).alias("s")).where("s IS NOT NULL")
    count = lambda condition: F.count_if(F.expr(condition))
    moves = sides.groupBy("run_date", F.col("s.at.year").alias("year"), F.col("s.at.month").alias("month")).agg(
        count("s.sign = 1 AND NOT stayed").alias("entered"), count("s.sign = -1 AND NOT stayed").alias("departed"),
        count("s.sign = 1 AND stayed").alias("amount_changed"), exact_sum("s.amount").alias("by"), F.sum("s.sign").alias("more"),
    )
    days = Window.partitionBy("year", "month").orderBy("run_date")

    def total(last: int) -> Column:
        upto = days.rowsBetween(Window.unboundedPreceding, last)
        return F.when(F.sum("more").over(upto) > 0, exact_sum("by", upto))

    first_day = bronze.agg(F.min("run_date")).first()[0]
    return moves.withColumns({"total_before": total(-1), "total_after": total(0)}).where(F.col("run_date") > F.lit(first_day)).select(
        "run_date", "year", "month", "entered", "departed", "amount_changed", "total_before", "total_after"
    )


def gold_restatements_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """The months of Gold that each landed delivery of transactions restated."""
    return month_restatements(bronze_transactions(spark, source_dir))


# Builds Silver as of every delivery day and compares each with the day before.
GOLD_RESTATEMENTS_BY_DELIVERY_SQL = f"""
WITH t AS (SELECT *, COALESCE('=' || transaction_id, '') AS k, CAST(month(transaction_date) AS INTEGER) AS month
           FROM ({TYPED_TRANSACTIONS_SQL}) typed),
days AS (SELECT run_date AS day, lag(run_date) OVER (ORDER BY run_date) AS before FROM (SELECT DISTINCT run_date FROM t) d),
states AS (SELECT * FROM (
  SELECT day, k, year, month, amount, row_number() OVER (PARTITION BY day, k ORDER BY run_date DESC,
    client_id ASC NULLS LAST, account_id ASC NULLS LAST, transaction_date ASC NULLS LAST,
    amount ASC NULLS LAST, currency ASC NULLS LAST, transaction_type ASC NULLS LAST,
    channel ASC NULLS LAST, status ASC NULLS LAST, balance_after ASC NULLS LAST, year ASC NULLS LAST) AS rn
  FROM days JOIN t ON t.run_date <= day) r WHERE rn = 1),
totals AS (SELECT day, year, month, CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS total FROM states GROUP BY ALL),
pairs AS (SELECT d.day, d.before, n.year, n.month, n.amount, o.k IS NULL AS fresh, o.year AS old_year, o.month AS old_month,
    o.amount AS old_amount, o.k IS NOT NULL AND o.year IS NOT DISTINCT FROM n.year AND o.month IS NOT DISTINCT FROM n.month AS stayed
  FROM days d JOIN states n ON n.day = d.day LEFT JOIN states o ON o.day = d.before AND o.k = n.k WHERE d.before IS NOT NULL),
moves AS (
  SELECT day, before, year, month, 1 AS e, 0 AS d, 0 AS c FROM pairs WHERE NOT stayed
  UNION ALL SELECT day, before, old_year, old_month, 0, 1, 0 FROM pairs WHERE NOT stayed AND NOT fresh
  UNION ALL SELECT day, before, year, month, 0, 0, 1 FROM pairs WHERE stayed AND amount <> old_amount),
m AS (SELECT day, before, year, month, CAST(sum(e) AS BIGINT) AS entered, CAST(sum(d) AS BIGINT) AS departed,
    CAST(sum(c) AS BIGINT) AS amount_changed FROM moves GROUP BY ALL)
SELECT m.day AS run_date, m.year, m.month, entered, departed, amount_changed, b.total AS total_before, a.total AS total_after
FROM m LEFT JOIN totals b ON b.day = m.before AND b.year IS NOT DISTINCT FROM m.year AND b.month IS NOT DISTINCT FROM m.month
LEFT JOIN totals a ON a.day = m.day AND a.year IS NOT DISTINCT FROM m.year AND a.month IS NOT DISTINCT FROM m.month
"""
