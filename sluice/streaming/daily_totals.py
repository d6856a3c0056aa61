"""Daily totals kept current from the snapshot stream, with late keys dropped.

Per micro-batch the watermark is the latest transaction date of all earlier
batches minus the allowed lateness.  A key is late when, in the batch where it
first appears, every row of it is dated before that watermark; its rows go to a
late-rows output and it is never counted, even if re-delivered.  Other keys
count with their newest version (Silver's rule).

State is three tables with one folder per epoch: progress (the batch's latest
dates), versions (for each key of the batch, the row that counts from now on, or
that the key is late) and changes (what the batch adds to the totals of each date
and takes from them).  A batch looks up its own keys in the versions of earlier
epochs and writes rows for these keys only; nothing stored is rewritten.
Per-epoch folders are overwritten on replay and a replay only reads state of
earlier epochs, so a stop at any point cannot double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.parsing import money_parts
from sluice.operators.cleaning import deduplicate
from sluice.operators.merge import table_exists
from sluice.plans import banking as B
from sluice.sources.sinks import export_parquet
from sluice.streaming.common import attempt_dir, file_stream, run_available
from sluice.workspace import shuffles_freed

LATENESS_DAYS = 30


def _null_safe_keys(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    r = right.select(F.col("transaction_id").alias("__k")).distinct()
    return left.join(r, left["transaction_id"].eqNullSafe(r["__k"]), how).drop("__k")


def _earlier(spark: SparkSession, path: str, epoch_id: int) -> DataFrame | None:
    if epoch_id == 0 or not table_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("epoch") < epoch_id)


def _changes(counted: DataFrame, replaced: DataFrame | None) -> DataFrame:
    """Per date, the measures of the rows that now count less those of the rows they replace.

    Amounts that are not whole cents can't be taken from a sum without a trace, so
    each such amount has a row of its own that says how often it was added."""
    rows = counted.select("transaction_id", "transaction_date", "amount", F.lit(1).alias("sign"))
    if replaced is not None:
        rows = rows.unionByName(replaced.select("transaction_id", "transaction_date", "amount", F.lit(-1).alias("sign")))
    cents, other = money_parts("amount")
    sign = F.col("sign")
    return rows.groupBy("transaction_date", other.alias("other_amount")).agg(
        F.sum(sign).alias("nb_rows"),
        F.sum(F.when(F.col("transaction_id").isNotNull(), sign).otherwise(0)).alias("nb_transactions"),
        F.sum(F.when(sign > 0, cents).otherwise(-cents)).alias("cents"),
        F.sum(F.when(F.col("amount") > B.HIGH_VALUE_THRESHOLD, sign).otherwise(0)).alias("high_value_count"),
    )


def run_daily_totals(
    spark: SparkSession, bronze_path: str, state: str, checkpoint: str, max_files: int | None = 1,
    lateness_days: int = LATENESS_DAYS,
) -> StreamingQuery:
    """Fold every snapshot file not yet processed into the totals under ``state``."""
    schema = spark.read.parquet(bronze_path).schema
    newest = B.newest_first(B.SILVER_TRANSACTION_COLUMNS, "transaction_id")

    def handle(batch: DataFrame, epoch_id: int):
        work = attempt_dir(f"{state}/_work", epoch_id)

        def staged(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{work}/{name}")
            return spark.read.parquet(f"{work}/{name}")

        def stored(df: DataFrame, name: str) -> DataFrame:
            export_parquet(df, f"{state}/{name}/epoch={epoch_id}")
            return spark.read.parquet(f"{state}/{name}/epoch={epoch_id}")

        typed = staged(B.conform_transactions(batch), "batch")
        # A row without a delivery day is older than any other.
        day = F.coalesce("run_date", F.lit("0001-01-01").cast("date"))
        now = stored(typed.agg(F.max("transaction_date").alias("max_date"), F.min(day).alias("first_day"),
                               F.max(day).alias("last_day")), "progress").first()
        progress = _earlier(spark, f"{state}/progress", epoch_id)
        if progress is None:
            stored(deduplicate(typed, ["transaction_id"], newest).withColumn("late", F.lit(False)), "versions")
            stored(typed.limit(0), "late_rows")
            stored(_changes(spark.read.parquet(f"{state}/versions/epoch={epoch_id}"), None), "changes")
            return
        max_date, last_day = progress.agg(F.max("max_date"), F.max("last_day")).first()

        # Rows of a newer delivery win whatever else they hold, so of the versions they
        # replace only what was counted is read.
        newer = None in (now["first_day"], last_day) or now["first_day"] > last_day
        columns = ["transaction_id", "transaction_date", "amount"] if newer else B.SILVER_TRANSACTION_COLUMNS
        versions = _earlier(spark, f"{state}/versions", epoch_id).select(*columns, "late", "epoch")
        known = staged(deduplicate(_null_safe_keys(versions, typed, "left_semi"), ["transaction_id"], [F.desc("epoch")]), "known")

        old = F.lit(False)
        if max_date is not None:
            old = F.coalesce(F.col("transaction_date") < F.date_sub(F.lit(max_date.isoformat()).cast("date"), lateness_days), F.lit(False))
        only_old = typed.groupBy("transaction_id").agg(F.every(old).alias("late")).where("late")
        late = staged(_null_safe_keys(only_old, known, "left_anti").unionByName(known.where("late").select("transaction_id", "late")), "late")
        stored(_null_safe_keys(typed, late, "left_semi"), "late_rows")

        replaced = known.where(~F.col("late"))
        rivals = _null_safe_keys(typed, late, "left_anti")
        if not newer:
            rivals = rivals.unionByName(replaced.select(*columns))
        winners = deduplicate(rivals, ["transaction_id"], newest).withColumn("late", F.lit(False))
        counted = stored(winners.unionByName(late, allowMissingColumns=True), "versions").where(~F.col("late"))
        stored(_changes(counted, replaced), "changes")

    with shuffles_freed(spark):
        return run_available(file_stream(spark, bronze_path, schema, max_files), handle, checkpoint, "daily_totals")


def current_totals(spark: SparkSession, state: str) -> DataFrame:
    """The totals of every date that has rows: the sum of all changes to it."""
    measures = ("nb_rows", "nb_transactions", "cents", "high_value_count")
    left = (
        spark.read.parquet(f"{state}/changes").groupBy("transaction_date", "other_amount")
        .agg(*[F.sum(m).alias(m) for m in measures]).where(F.col("nb_rows") > 0)
    )
    exact, rest = F.sum("cents").cast("double"), F.sum(F.col("other_amount") * F.col("nb_rows"))
    return left.groupBy("transaction_date").agg(
        F.sum("nb_transactions").alias("nb_transactions"),
        F.coalesce(exact + rest, exact, rest).alias("total_amount"),
        F.sum("high_value_count").alias("high_value_count"),
    )


def late_rows(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(f"{state}/late_rows").drop("epoch")
